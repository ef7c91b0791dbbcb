SELECT min(day) AS week_start_date, count(*) AS sessions,
    count(*) FILTER (utm_source = 'gsearch' AND device_type = 'desktop') AS gsearch_desktop,
    count(*) FILTER (utm_source = 'bsearch' AND device_type = 'desktop') AS bsearch_desktop,
    round(10000 * bsearch_desktop / nullif(gsearch_desktop, 0)) / 100 AS desktop_percent,
    count(*) FILTER (utm_source = 'gsearch' AND device_type = 'mobile') AS gsearch_mobile,
    count(*) FILTER (utm_source = 'bsearch' AND device_type = 'mobile') AS bsearch_mobile,
    round(10000 * bsearch_mobile / nullif(gsearch_mobile, 0)) / 100 AS mobile_percent
FROM {{paid_search_sessions}}
GROUP BY yr, week_no
