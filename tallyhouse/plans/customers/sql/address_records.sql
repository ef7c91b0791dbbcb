-- The raw rows with empty text as null.
SELECT * REPLACE (
    nullif(address, '') AS address, nullif(state, '') AS state, nullif(country, '') AS country
)
FROM customer_addresses
