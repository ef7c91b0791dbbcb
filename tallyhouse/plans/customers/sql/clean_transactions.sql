WITH typed AS (
    SELECT transaction_id, product_id, customer_id,
        try_cast(regexp_extract(transaction_date, '^\d{4}-\d\d-\d\d') AS DATE) AS transaction_date,
        online_order, brand, product_line, product_class, product_size,
        try_cast(list_price::VARCHAR AS DECIMAL(18, 2)) AS list_price,
        try_cast(regexp_replace(standard_cost, '[$, ]', '', 'g') AS DECIMAL(18, 2))
            AS standard_cost,
        try(DATE '1900-01-01' + trunc(product_first_sold_date)::INT) AS product_first_sold_date
    FROM {{transaction_records}}
    WHERE order_status <> 'Cancelled'
)
SELECT * FROM (FROM typed WHERE COLUMNS(*) IS NOT NULL)
WHERE year(transaction_date) >= 1 AND year(product_first_sold_date) BETWEEN 1 AND 9999
