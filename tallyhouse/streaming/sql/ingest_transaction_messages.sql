SELECT msg_offset, CASE
        WHEN body IS NULL THEN 'malformed'
        WHEN category || location || payment_method || price || product_id || quantity
            || event_time || transaction_id || user_id IS NULL THEN 'incomplete'
        ELSE 'ok'
    END AS status,
    category, location, payment_method, price, product_id, quantity, event_time, transaction_id,
    user_id
FROM {{parsed_messages}}
