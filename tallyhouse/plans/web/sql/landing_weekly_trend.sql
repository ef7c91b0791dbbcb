SELECT min(viewed)::DATE AS week_start_date, count(DISTINCT website_session_id) AS sessions,
    count(DISTINCT website_session_id) FILTER (url = '/home') AS home_sessions,
    count(DISTINCT website_session_id) FILTER (url = '/lander-1') AS lander_sessions,
    count(bounced_id) / sessions AS bounce_rate
FROM {{paid_sessions}}
JOIN {{dated_views}} USING (website_session_id)
LEFT JOIN {{bounced_sessions}} USING (website_session_id)
WHERE url IN ('/home', '/lander-1')
GROUP BY strftime(viewed, '%Y %U')
