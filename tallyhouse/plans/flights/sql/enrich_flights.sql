SELECT direction, arrival_airport, departure_airport,
    nullif(c2, '') AS city, nullif(c3, '') AS country,
    if(isfinite(try_cast(c6 AS DOUBLE)), try_cast(c6 AS DOUBLE), NULL) AS latitude,
    if(isfinite(try_cast(c7 AS DOUBLE)), try_cast(c7 AS DOUBLE), NULL) AS longitude,
    first_seen_timestamp, last_seen_timestamp
FROM {{matched_flights}}
