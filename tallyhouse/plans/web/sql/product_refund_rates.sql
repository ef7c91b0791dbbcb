SELECT year(timezone('UTC', sold.created_at))::INT AS yr,
    month(timezone('UTC', sold.created_at))::INT AS mo, product_id,
    count(DISTINCT sold.order_item_id) AS items_sold,
    count(DISTINCT refund.order_item_id) AS items_refunded,
    items_refunded / items_sold AS refund_rate
FROM order_items AS sold
LEFT JOIN order_item_refunds AS refund ON refund.order_item_id = sold.order_item_id
GROUP BY yr, mo, product_id
