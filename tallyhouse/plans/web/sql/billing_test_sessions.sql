SELECT DISTINCT url, website_session_id
FROM {{dated_sessions}} JOIN {{dated_views}} USING (website_session_id)
WHERE url IN ('/billing', '/billing-2') AND began < '2012-11-10'
    AND view_id >= (SELECT min(view_id) FROM {{dated_views}} WHERE url = '/billing-2')
