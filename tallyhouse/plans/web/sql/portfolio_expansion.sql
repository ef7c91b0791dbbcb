SELECT if(began < '2013-12-12', 'pre', 'post') AS period,
    count(DISTINCT website_session_id) AS sessions, count(order_id) AS orders,
    100 * orders / sessions AS conversion_percent,
    sum(price_usd)::DOUBLE / nullif(orders, 0) AS avg_order_value,
    sum(items_purchased) / nullif(orders, 0) AS products_per_order,
    sum(price_usd)::DOUBLE / sessions AS revenue_per_session
FROM {{dated_sessions}} LEFT JOIN web_orders USING (website_session_id)
WHERE began BETWEEN '2013-11-12' AND '2014-01-12'
GROUP BY period
