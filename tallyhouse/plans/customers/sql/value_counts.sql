SELECT table_name, column_name, value AS column_value, count(*) AS frequency
FROM {{spreadsheet_values}}
WHERE kind = 'categorical' AND table_name <> 'prospects'
    AND column_name <> 'default_text' AND column_name NOT LIKE 'unnamed%'
GROUP BY ALL
ORDER BY table_name, column_name, frequency DESC
