WITH fences AS (
    SELECT table_name, column_name, q1, q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM {{describe_numeric}}
)
SELECT fences.*, count(*) FILTER (number < lower_fence) AS low_outliers,
    count(*) FILTER (number > upper_fence) AS high_outliers
FROM fences JOIN {{customer_numbers}} USING (table_name, column_name)
GROUP BY ALL
