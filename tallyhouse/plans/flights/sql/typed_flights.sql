SELECT direction, icao24 AS icao24_code, callsign, est_departure_airport AS departure_airport,
    est_arrival_airport AS arrival_airport,
    CASE WHEN first_seen BETWEEN epoch(DATE '0001-01-01') AND epoch(DATE '9999-12-31') + 86399
        THEN make_timestamp(first_seen * 1000000) END AS first_seen_timestamp,
    CASE WHEN last_seen BETWEEN epoch(DATE '0001-01-01') AND epoch(DATE '9999-12-31') + 86399
        THEN make_timestamp(last_seen * 1000000) END AS last_seen_timestamp,
    CASE direction WHEN 'arrival' THEN departure_airport ELSE arrival_airport END AS far_end,
    extract_date
FROM flight_records
