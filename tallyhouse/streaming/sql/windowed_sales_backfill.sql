SELECT window_start, window_end, category, sum(price * quantity) AS total_sales,
    avg(price) AS avg_price, sum(quantity)::BIGINT AS total_quantity, count(*) AS num_transactions
FROM {{sales_events}}
GROUP BY ALL
