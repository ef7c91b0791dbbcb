SELECT url AS landing_page, count(*) AS sessions,
    count(*) FILTER (pageviews = 1) AS bounced_sessions, bounced_sessions / sessions AS bounce_rate
FROM {{landing_views}}
GROUP BY url
