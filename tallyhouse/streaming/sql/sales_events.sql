SELECT msg_key, msg_value, timezone('UTC', received_at) AS received, category, price, quantity,
    event_time, date_trunc('minute', event_time) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end
FROM {{parsed_messages}}
WHERE category IS NOT NULL AND event_time IS NOT NULL
