SELECT url AS landing_page, count(DISTINCT website_session_id) AS sessions,
    count(bounced_id) AS bounced_sessions, bounced_sessions / sessions AS bounce_rate
FROM {{paid_sessions}}
JOIN {{dated_views}} USING (website_session_id)
LEFT JOIN {{bounced_sessions}} USING (website_session_id)
WHERE url IN ('/home', '/lander-1') AND began BETWEEN '2012-06-19' AND '2012-07-28'
GROUP BY url
