SELECT table_name, column_name,
    if(data_type IN ('INTEGER', 'BIGINT', 'DOUBLE'), 'numeric', 'categorical') AS kind,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END
        AS data_type
FROM information_schema.columns
WHERE column_name <> 'row_no' AND table_name IN (
    'customer_demographics', 'customer_addresses', 'customer_transactions', 'prospects'
)
