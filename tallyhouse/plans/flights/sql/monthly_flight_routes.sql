WITH timed AS (
    SELECT *, date_diff('second', first_seen_timestamp, last_seen_timestamp) / 60 AS minutes,
        (SELECT min(nullif(c3, '')) FROM airport_rows WHERE nullif(c5, '') = far_end) AS country
    FROM {{typed_flights}}
    WHERE direction IN ('arrival', 'departure')
)
SELECT direction, date_trunc('month', first_seen_timestamp)::DATE AS month, departure_airport,
    arrival_airport, country, count(*) AS flights, avg(minutes) FILTER (minutes > 0) AS mean_minutes
FROM timed
GROUP BY ALL
