WITH arrivals AS (
    SELECT website_session_id, created_at FROM website_sessions
    UNION ALL SELECT website_session_id, created_at FROM website_pageviews
    UNION ALL SELECT website_session_id, created_at FROM web_orders
), loads AS (
    SELECT website_session_id,
        if(timezone('UTC', max(created_at)) < '2013-11-26 12:00:00', 1, 2) AS last_load
    FROM arrivals
    GROUP BY website_session_id
)
SELECT * FROM {{session_facts}} JOIN loads USING (website_session_id)
