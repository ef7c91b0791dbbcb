SELECT count(DISTINCT website_session_id) AS sessions, count(bounced_id) AS bounced_sessions,
    bounced_sessions / nullif(sessions, 0) AS bounce_rate
FROM website_sessions
JOIN {{dated_views}} USING (website_session_id)
LEFT JOIN {{bounced_sessions}} USING (website_session_id)
WHERE url = '/home'
