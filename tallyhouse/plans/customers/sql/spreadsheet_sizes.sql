SELECT 'customer_demographics' AS table_name, count(*) AS row_count FROM customer_demographics
UNION ALL SELECT 'customer_addresses', count(*) FROM customer_addresses
UNION ALL SELECT 'customer_transactions', count(*) FROM customer_transactions
UNION ALL SELECT 'prospects', count(*) FROM prospects
