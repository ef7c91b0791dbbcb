WITH typed AS (
    SELECT *, try_cast(regexp_extract(transaction_date, '^\d{4}-\d\d-\d\d') AS DATE) AS day,
        try_cast(list_price::VARCHAR AS DECIMAL(18, 2)) AS price,
        try_cast(regexp_replace(standard_cost, '[$, ]', '', 'g') AS DECIMAL(18, 2)) AS cost,
        try(DATE '1900-01-01' + trunc(product_first_sold_date)::INT) AS first_sold
    FROM {{transaction_records}}
)
SELECT CASE
        WHEN order_status = 'Cancelled' THEN 'cancelled'
        WHEN transaction_id IS NULL THEN 'missing transaction_id'
        WHEN product_id IS NULL THEN 'missing product_id'
        WHEN customer_id IS NULL THEN 'missing customer_id'
        WHEN transaction_date IS NULL THEN 'missing transaction_date'
        WHEN online_order IS NULL THEN 'missing online_order'
        WHEN order_status IS NULL THEN 'missing order_status'
        WHEN brand IS NULL THEN 'missing brand'
        WHEN product_line IS NULL THEN 'missing product_line'
        WHEN product_class IS NULL THEN 'missing product_class'
        WHEN product_size IS NULL THEN 'missing product_size'
        WHEN list_price IS NULL THEN 'missing list_price'
        WHEN standard_cost IS NULL THEN 'missing standard_cost'
        WHEN product_first_sold_date IS NULL THEN 'missing product_first_sold_date'
        WHEN day IS NULL OR year(day) < 1 THEN 'unreadable transaction_date'
        WHEN price IS NULL THEN 'unreadable list_price'
        WHEN cost IS NULL THEN 'unreadable standard_cost'
        WHEN first_sold IS NULL OR year(first_sold) NOT BETWEEN 1 AND 9999
            THEN 'unreadable product_first_sold_date'
        ELSE 'kept'
    END AS outcome,
    count(*) AS row_count, coalesce(sum(price), 0)::DECIMAL(18, 2) AS list_price
FROM typed
GROUP BY outcome
