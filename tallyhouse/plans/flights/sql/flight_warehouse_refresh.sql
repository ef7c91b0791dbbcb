WITH countries AS (
    SELECT direction, nullif(c3, '') AS country, count(*) AS n
    FROM {{matched_flights}}
    WHERE extract_date >= (SELECT max(extract_date) - 364 FROM flight_records)
    GROUP BY ALL
), totals AS (
    SELECT direction, verb, count(n) AS countries, coalesce(sum(n), 0)::BIGINT AS flights
    FROM (VALUES ('arrival', 'arriving'), ('departure', 'departing')) AS names (direction, verb)
    LEFT JOIN countries USING (direction)
    GROUP BY ALL
)
SELECT direction || '_airport' AS table_name, flights AS row_count, flights FROM totals
UNION ALL SELECT 'num_flights_' || verb, 1, flights FROM totals
UNION ALL SELECT 'top_countries_' || verb, countries, flights FROM totals
