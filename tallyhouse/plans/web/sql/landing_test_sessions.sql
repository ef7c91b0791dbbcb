SELECT DISTINCT url, website_session_id
FROM {{paid_sessions}} JOIN {{dated_views}} USING (website_session_id)
WHERE url IN ('/home', '/lander-1') AND began < '2012-07-28'
    AND view_id >= (SELECT min(view_id) FROM {{dated_views}} WHERE url = '/lander-1')
