WITH compared AS (
    SELECT timezone('UTC', o.created_at) AS placed,
        o.price_usd AS stated, sum(i.price_usd) AS summed,
        CASE
            WHEN count(order_item_id) = 0 THEN 'no_items'
            WHEN bool_or(o.price_usd + items_purchased + i.price_usd IS NULL) THEN 'missing_values'
            WHEN count(*) <> items_purchased THEN 'count_differs'
            WHEN summed <> o.price_usd THEN 'price_differs'
            ELSE 'agrees'
        END AS outcome
    FROM web_orders AS o LEFT JOIN order_items AS i USING (order_id)
    GROUP BY order_id, o.created_at, o.price_usd, items_purchased
)
SELECT year(placed)::INT AS yr, month(placed)::INT AS mo, outcome, count(*) AS orders,
    coalesce(sum(stated), 0)::DECIMAL(18, 2) AS order_revenue,
    coalesce(sum(summed), 0)::DECIMAL(18, 2) AS item_revenue
FROM compared
GROUP BY ALL
