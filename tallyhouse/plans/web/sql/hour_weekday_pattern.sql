WITH hours AS (
    SELECT day, dayname(day) AS name, hour(began)::INT AS hr, count(*) AS sessions
    FROM {{dated_sessions}}
    GROUP BY ALL
)
SELECT hr,
    round(avg(sessions) FILTER (name = 'Monday'))::BIGINT AS monday,
    round(avg(sessions) FILTER (name = 'Tuesday'))::BIGINT AS tuesday,
    round(avg(sessions) FILTER (name = 'Wednesday'))::BIGINT AS wednesday,
    round(avg(sessions) FILTER (name = 'Thursday'))::BIGINT AS thursday,
    round(avg(sessions) FILTER (name = 'Friday'))::BIGINT AS friday,
    round(avg(sessions) FILTER (name = 'Saturday'))::BIGINT AS saturday,
    round(avg(sessions) FILTER (name = 'Sunday'))::BIGINT AS sunday
FROM hours
GROUP BY hr
ORDER BY hr
