WITH labelled AS (
    SELECT 'all' AS traffic, * FROM {{dated_sessions}}
    UNION ALL
    SELECT 'gsearch', * FROM {{dated_sessions}} WHERE utm_source = 'gsearch'
)
SELECT traffic, yr, mo, count(DISTINCT website_session_id) AS sessions, count(order_id) AS orders,
    round(10000 * orders / sessions) / 100 AS conversion_percent
FROM labelled LEFT JOIN web_orders USING (website_session_id)
GROUP BY traffic, yr, mo
