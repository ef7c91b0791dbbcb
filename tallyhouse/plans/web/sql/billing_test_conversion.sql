SELECT url AS billing_page, count(DISTINCT website_session_id) AS sessions,
    count(order_id) AS orders, orders / sessions AS conversion_rate
FROM {{billing_test_sessions}} LEFT JOIN web_orders USING (website_session_id)
GROUP BY url
