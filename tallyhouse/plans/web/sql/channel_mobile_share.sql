SELECT utm_source, count(*) AS sessions,
    count(*) FILTER (device_type = 'mobile') AS mobile_sessions,
    round(10000 * mobile_sessions / sessions) / 100 AS mobile_percent
FROM {{paid_search_sessions}}
GROUP BY utm_source
