SELECT device_type, count(DISTINCT website_session_id) AS sessions, count(order_id) AS orders,
    count(order_id) / sessions AS conversion_rate
FROM {{paid_sessions}} LEFT JOIN web_orders USING (website_session_id)
GROUP BY device_type
ORDER BY conversion_rate DESC
