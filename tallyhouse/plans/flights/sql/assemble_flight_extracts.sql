WITH days AS (
    SELECT unnest(generate_series(min(extract_date), max(extract_date), INTERVAL 1 DAY))::DATE
        AS extract_date
    FROM flight_records
), extracts AS (
    SELECT direction, extract_date, count(*) AS records FROM flight_records GROUP BY ALL
), firsts AS (
    SELECT direction, extract_date, count(*) AS new_flights
    FROM (
        SELECT * EXCLUDE (extract_date), min(extract_date) AS extract_date
        FROM flight_records
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT direction, extract_date, coalesce(records, 0) AS records,
    coalesce(new_flights, 0) AS new_flights
FROM (SELECT unnest(['arrival', 'departure']) AS direction, extract_date FROM days)
LEFT JOIN extracts USING (direction, extract_date)
LEFT JOIN firsts USING (direction, extract_date)
