SELECT * FROM {{dated_sessions}} WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
