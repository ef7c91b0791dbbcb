SELECT table_name, column_name, count(number) AS value_count, avg(number) AS mean,
    stddev_samp(number) AS std_dev, min(number) AS min_value, quantile_cont(number, 0.25) AS q1,
    quantile_cont(number, 0.5) AS median, quantile_cont(number, 0.75) AS q3,
    max(number) AS max_value
FROM {{customer_numbers}}
GROUP BY table_name, column_name
