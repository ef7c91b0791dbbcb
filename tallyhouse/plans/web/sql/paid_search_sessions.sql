SELECT * FROM {{dated_sessions}}
WHERE utm_source IN ('gsearch', 'bsearch') AND utm_campaign = 'nonbrand'
