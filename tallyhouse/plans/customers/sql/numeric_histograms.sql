WITH ranges AS (
    SELECT table_name, column_name, min(number) AS lo, max(number) AS hi
    FROM {{customer_numbers}}
    WHERE number IS NOT NULL
    GROUP BY ALL
), bins AS (
    SELECT *, unnest(generate_series(1, if(lo = hi, 1, 50)))::INT AS bin_no FROM ranges
), binned AS (
    SELECT table_name, column_name, number,
        if(lo = hi, 1, least(50, 1 + floor(50 * (number - lo) / (hi - lo))))::INT AS bin_no
    FROM {{customer_numbers}} JOIN ranges USING (table_name, column_name)
)
SELECT table_name, column_name, bin_no, lo + (bin_no - 1) * (hi - lo) / 50 AS bin_start,
    lo + bin_no * (hi - lo) / 50 AS bin_end, count(number) AS frequency
FROM bins LEFT JOIN binned USING (table_name, column_name, bin_no)
GROUP BY ALL
