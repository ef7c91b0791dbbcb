SELECT count(DISTINCT website_session_id) AS sessions, count(order_id) AS orders,
    count(order_id) / nullif(sessions, 0) AS conversion_rate
FROM {{paid_sessions}} LEFT JOIN web_orders USING (website_session_id)
