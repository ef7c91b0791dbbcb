SELECT yr, mo, count(DISTINCT website_session_id) AS sessions, count(order_id) AS orders,
    round(10000 * orders / sessions) / 100 AS conversion_percent,
    round((100 * sum(price_usd))::BIGINT / sessions) / 100 AS revenue_per_session,
    count(*) FILTER (primary_product_id = 1) AS product_one_orders,
    count(*) FILTER (primary_product_id = 2) AS product_two_orders
FROM {{dated_sessions}} LEFT JOIN web_orders USING (website_session_id)
GROUP BY yr, mo
