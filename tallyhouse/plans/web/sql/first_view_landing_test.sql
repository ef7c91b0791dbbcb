SELECT url AS landing_page, count(DISTINCT website_session_id) AS sessions,
    count(DISTINCT website_session_id) FILTER (pageviews = 1) AS bounced_sessions,
    count(order_id) AS orders,
    bounced_sessions / sessions AS bounce_rate, count(order_id) / sessions AS conversion_rate
FROM (SELECT DISTINCT website_session_id, began FROM {{paid_sessions}})
JOIN {{landing_views}} USING (website_session_id)
LEFT JOIN web_orders USING (website_session_id)
WHERE url IN ('/home', '/lander-1') AND began BETWEEN '2012-06-19' AND '2012-07-28'
GROUP BY url
