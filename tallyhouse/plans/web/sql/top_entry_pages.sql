SELECT url AS landing_page, count(*) AS sessions
FROM {{landing_views}}
GROUP BY url
ORDER BY url NULLS FIRST
