SELECT customer_id,
    (max(max(transaction_date)) OVER () - max(transaction_date))::INT AS recency_days,
    count(*) AS frequency, sum(list_price - standard_cost)::DECIMAL(18, 2) AS monetary
FROM {{clean_transactions}}
GROUP BY customer_id
