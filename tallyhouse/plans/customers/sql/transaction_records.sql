-- The raw rows with empty text and NaN as null.
SELECT transaction_id, product_id, customer_id, online_order,
    if(isnan(list_price), NULL, list_price) AS list_price,
    if(isnan(product_first_sold_date), NULL, product_first_sold_date) AS product_first_sold_date,
    nullif(COLUMNS('^(transaction_date|order_status|brand|standard_cost)$'), ''),
    nullif(COLUMNS('^product_(line|class|size)$|^unnamed_'), '')
FROM customer_transactions
