SELECT min(day) AS week_start_date, count(*) AS sessions,
    count(*) FILTER (utm_source = 'gsearch') AS gsearch_sessions,
    count(*) FILTER (utm_source = 'bsearch') AS bsearch_sessions
FROM {{paid_search_sessions}}
GROUP BY yr, week_no
