SELECT url AS landing_page, count(DISTINCT website_session_id) AS sessions,
    count(order_id) AS orders, round(10000 * orders / sessions) / 100 AS conversion_percent
FROM {{landing_test_sessions}} LEFT JOIN web_orders USING (website_session_id)
GROUP BY url
