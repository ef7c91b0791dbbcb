-- The finite numbers of the three customer tables; a column without any has one null row.
SELECT table_name, column_name, number
FROM {{spreadsheet_columns}}
LEFT JOIN (
    SELECT table_name, column_name, try_cast(value AS DOUBLE) AS number
    FROM {{spreadsheet_values}}
    WHERE isfinite(number)
) USING (table_name, column_name)
WHERE kind = 'numeric' AND table_name <> 'prospects'
