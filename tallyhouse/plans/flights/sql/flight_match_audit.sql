WITH looked_up AS (
    SELECT *, (SELECT count(*) FROM airport_rows WHERE nullif(c5, '') = far_end) AS matches
    FROM {{typed_flights}}
    WHERE direction IN ('arrival', 'departure')
)
SELECT direction, CASE
        WHEN far_end IS NULL THEN 'no_code'
        WHEN matches = 0 THEN 'unknown_code'
        WHEN matches = 1 THEN 'one_match'
        ELSE 'several_matches'
    END AS outcome,
    count(*) AS flights, count(DISTINCT far_end) AS codes,
    sum(greatest(matches, 1))::BIGINT AS report_rows
FROM looked_up
GROUP BY ALL
