-- One row per filled cell, as text.
WITH cells AS (
    SELECT 'customer_demographics' AS table_name, *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM customer_demographics) ON COLUMNS(*))
    UNION ALL
    SELECT 'customer_addresses', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM customer_addresses) ON COLUMNS(*))
    UNION ALL
    SELECT 'customer_transactions', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM customer_transactions) ON COLUMNS(*))
    UNION ALL
    SELECT 'prospects', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM prospects) ON COLUMNS(*))
)
SELECT known.*, value
FROM {{spreadsheet_columns}} AS known
JOIN cells ON cells.table_name = known.table_name AND name = column_name
WHERE value <> '' AND NOT (kind = 'numeric' AND value IN ('nan', '-nan'))
