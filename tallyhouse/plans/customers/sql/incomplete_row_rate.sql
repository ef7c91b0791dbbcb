WITH complete (table_name, complete_rows) AS (
    SELECT 'customer_demographics', count(*) FROM {{demographic_records}}
    WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'customer_addresses', count(*) FROM {{address_records}} WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'customer_transactions', count(*) FROM {{transaction_records}}
    WHERE COLUMNS(lambda name: name NOT LIKE 'unnamed%') IS NOT NULL
    UNION ALL
    SELECT 'prospects', count(*) FROM {{prospect_records}} WHERE COLUMNS(*) IS NOT NULL
)
SELECT table_name, row_count, row_count - complete_rows AS incomplete_rows,
    round_even(10000 * incomplete_rows / nullif(row_count, 0), 0) / 100 AS incomplete_percent
FROM {{spreadsheet_sizes}} JOIN complete USING (table_name)
