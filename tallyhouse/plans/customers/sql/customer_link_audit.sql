WITH ids AS (
    SELECT customer_id AS id FROM customer_demographics
    UNION SELECT customer_id FROM customer_addresses
    UNION SELECT customer_id FROM customer_transactions
), linked AS (
    SELECT EXISTS (FROM customer_demographics WHERE customer_id = id) AS has_demographics,
        EXISTS (FROM customer_addresses WHERE customer_id = id) AS has_address,
        (SELECT count(*) FROM customer_transactions WHERE customer_id = id) AS purchases
    FROM ids
    WHERE id IS NOT NULL
)
SELECT has_demographics, has_address, purchases > 0 AS has_transactions, count(*) AS customers,
    sum(purchases)::BIGINT AS transaction_rows
FROM linked
GROUP BY ALL
