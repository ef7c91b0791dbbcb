WITH marked AS (
    SELECT *, received::DATE = min(received::DATE) OVER (PARTITION BY window_start, category)
        AS in_first_delivery
    FROM {{sales_events}}
)
SELECT window_start, window_end, category, sum(price * quantity) AS total_sales,
    avg(price) FILTER (in_first_delivery) AS avg_price,
    (sum(quantity) FILTER (in_first_delivery))::BIGINT AS total_quantity,
    count(*) AS num_transactions
FROM marked
GROUP BY ALL
