SELECT yr, mo,
    count(*) FILTER (utm_source = 'gsearch') AS gsearch_sessions,
    count(*) FILTER (utm_source = 'bsearch') AS bsearch_sessions,
    count(*) FILTER (utm_source IS NULL AND http_referer IS NOT NULL) AS organic_sessions,
    count(*) FILTER (utm_source IS NULL AND http_referer IS NULL) AS direct_sessions
FROM {{dated_sessions}}
GROUP BY yr, mo
