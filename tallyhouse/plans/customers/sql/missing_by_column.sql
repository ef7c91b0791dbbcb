SELECT table_name, column_name, data_type, row_count, null_count, null_percent
FROM {{profile_columns}} JOIN {{spreadsheet_columns}} USING (table_name, column_name)
ORDER BY table_name, null_count DESC
