WITH frequencies AS (
    SELECT table_name, column_name, value, count(*) AS n FROM {{spreadsheet_values}} GROUP BY ALL
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS value_count,
    count(value) AS distinct_count, first(value ORDER BY n DESC, value) AS top_value,
    max(n) AS top_count
FROM {{spreadsheet_columns}} LEFT JOIN frequencies USING (table_name, column_name)
WHERE kind = 'categorical' AND table_name <> 'prospects'
GROUP BY table_name, column_name
