SELECT event_time::DATE AS event_date, category, sum(price * quantity) AS total_sales,
    sum(quantity)::BIGINT AS total_quantity, count(*) AS num_transactions
FROM (SELECT DISTINCT * EXCLUDE (received) FROM {{sales_events}})
GROUP BY ALL
