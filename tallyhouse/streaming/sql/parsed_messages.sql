WITH bodies AS (
    SELECT *, CASE WHEN try(json_type(msg_value)) = 'OBJECT' THEN msg_value END AS body
    FROM transaction_messages
), fields AS (
    -- Numbers are taken as their JSON text, so a quoted one keeps its quotes and fails the cast.
    SELECT *, body ->> 'category' AS category, body ->> 'location' AS location,
        body ->> 'payment_method' AS payment_method,
        try_cast((body -> 'price')::VARCHAR AS DOUBLE) AS any_price,
        list_transform(
            json_extract(
                body, ['product_id', 'quantity', 'timestamp', 'transaction_id', 'user_id']
            ),
            lambda number: try_cast(regexp_extract(number::VARCHAR, '^-?\d+$') AS INT)
        ) AS whole
    FROM bodies
)
SELECT * EXCLUDE (any_price, whole), if(isfinite(any_price), any_price, NULL) AS price,
    whole[1] AS product_id, whole[2] AS quantity,
    if(whole[3] >= 1, make_timestamp(whole[3]::BIGINT * 1000000), NULL) AS event_time,
    whole[4] AS transaction_id, whole[5] AS user_id
FROM fields
