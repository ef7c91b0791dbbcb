WITH demographics AS (
    SELECT 'customer_demographics' AS table_name, count(*) AS records,
        count(DISTINCT customer_id) AS customers,
        records - (
            SELECT count(*) FROM {{demographic_records}}
            WHERE COLUMNS(* EXCLUDE (default_text)) IS NOT NULL
        ) AS completeness,
        count(dob) - count(try_cast(regexp_extract(dob, '^\d{4}-\d\d-\d\d') AS DATE))
            FILTER (dob NOT LIKE '0000%') AS accuracy,
        count(*) FILTER (gender NOT IN ('Female', 'Male')) AS consistency,
        count(*) FILTER (deceased_indicator IN ('Y', 'Yes')) AS currency,
        count(default_text) AS relevancy
    FROM {{demographic_records}}
), addresses AS (
    SELECT 'customer_addresses' AS table_name, count(*) AS records,
        count(DISTINCT customer_id) AS customers,
        records - (SELECT count(*) FROM {{address_records}} WHERE COLUMNS(*) IS NOT NULL)
            AS completeness,
        count(*) FILTER (state IN ('New South Wales', 'Victoria')) AS consistency
    FROM {{address_records}}
), transactions AS (
    SELECT 'customer_transactions' AS table_name, count(*) AS records,
        count(DISTINCT customer_id) AS customers,
        records - (
            SELECT count(*) FROM {{transaction_records}}
            WHERE COLUMNS(lambda name: name NOT LIKE 'unnamed%') IS NOT NULL
        ) AS completeness,
        count(coalesce(*COLUMNS('^unnamed_'))) AS relevancy,
        count(*) FILTER (
            product_id = 0 OR NOT regexp_full_match(standard_cost, '\$\d{1,3}(,\d{3})*\.\d\d')
        ) AS validity
    FROM {{transaction_records}}
), scored AS (
    SELECT *
    FROM (FROM demographics UNION ALL BY NAME FROM addresses UNION ALL BY NAME FROM transactions)
    JOIN (SELECT table_name, surplus_rows AS uniqueness FROM {{duplicate_rows}}) USING (table_name)
)
SELECT table_name, name AS dimension, records, customers, value AS failing_rows
FROM (UNPIVOT scored ON COLUMNS(* EXCLUDE (table_name, records, customers)))
