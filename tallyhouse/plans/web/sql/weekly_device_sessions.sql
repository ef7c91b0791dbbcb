SELECT min(day) AS week_start_date,
    count(*) FILTER (device_type = 'desktop') AS desktop_sessions,
    count(*) FILTER (device_type = 'mobile') AS mobile_sessions
FROM {{paid_sessions}}
GROUP BY yr, week_no
