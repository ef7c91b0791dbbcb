SELECT url AS pageview_url, count(DISTINCT website_session_id) AS sessions
FROM {{dated_views}}
GROUP BY url
ORDER BY sessions DESC
