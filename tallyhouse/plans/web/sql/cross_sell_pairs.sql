WITH taken AS (
    SELECT order_id, primary_product_id,
        count(*) OVER (PARTITION BY primary_product_id) AS primary_orders
    FROM web_orders
    WHERE timezone('UTC', created_at) >= '2013-09-25' AND primary_product_id IS NOT NULL
)
SELECT primary_product_id, product_id AS added_product_id, count(DISTINCT order_id) AS pair_orders,
    primary_orders, pair_orders / primary_orders AS attach_rate
FROM taken JOIN order_items USING (order_id)
WHERE product_id <> primary_product_id
GROUP BY primary_product_id, product_id, primary_orders
