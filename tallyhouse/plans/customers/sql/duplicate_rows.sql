WITH repeats (table_name, copies) AS (
    SELECT 'customer_demographics', n
    FROM (SELECT * EXCLUDE (row_no), count(*) AS n FROM {{demographic_records}} GROUP BY ALL)
    UNION ALL
    SELECT 'customer_addresses', n
    FROM (SELECT * EXCLUDE (row_no), count(*) AS n FROM {{address_records}} GROUP BY ALL)
    UNION ALL
    SELECT 'customer_transactions', n
    FROM (SELECT *, count(*) AS n FROM {{transaction_records}} GROUP BY ALL)
)
SELECT table_name, row_count, count(*) FILTER (copies > 1) AS repeated_records,
    row_count - count(copies) AS surplus_rows, surplus_rows > 0 AS has_duplicates
FROM {{spreadsheet_sizes}} LEFT JOIN repeats USING (table_name)
WHERE table_name <> 'prospects'
GROUP BY table_name, row_count
