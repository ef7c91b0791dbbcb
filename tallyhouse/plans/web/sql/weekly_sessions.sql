SELECT min(day) AS week_start_date, count(*) AS sessions
FROM {{paid_sessions}}
GROUP BY yr, week_no
