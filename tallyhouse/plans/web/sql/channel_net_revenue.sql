WITH settled AS (
    SELECT website_session_id, order_id, price_usd, (
        SELECT sum(refund_amount_usd)
        FROM order_items JOIN order_item_refunds USING (order_item_id)
        WHERE order_items.order_id = web_orders.order_id
    ) AS repaid
    FROM web_orders
)
SELECT channel_group, device_type, count(DISTINCT website_session_id) AS sessions,
    count(order_id) AS orders, coalesce(sum(price_usd), 0)::DECIMAL(18, 2) AS revenue,
    coalesce(sum(repaid), 0)::DECIMAL(18, 2) AS refunded,
    (revenue - refunded)::DOUBLE / sessions AS net_per_session
FROM {{dated_sessions}} LEFT JOIN settled USING (website_session_id)
GROUP BY channel_group, device_type
