SELECT table_name, column_name, known.kind, row_count, row_count - count(value) AS null_count,
    round_even(10000 * null_count / nullif(row_count, 0), 0) / 100 AS null_percent,
    count(DISTINCT if(known.kind = 'numeric' AND value = '-0.0', '0.0', value)) AS distinct_count
FROM {{spreadsheet_columns}} AS known
JOIN {{spreadsheet_sizes}} USING (table_name)
LEFT JOIN {{spreadsheet_values}} USING (table_name, column_name)
GROUP BY table_name, column_name, known.kind, row_count
ORDER BY table_name, null_count DESC
