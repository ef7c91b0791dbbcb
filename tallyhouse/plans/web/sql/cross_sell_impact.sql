WITH carts AS (
    SELECT if(viewed < '2013-09-25', 'pre', 'post') AS period, website_session_id,
        min(view_id) AS cart_id
    FROM {{dated_views}}
    WHERE url = '/cart' AND viewed BETWEEN '2013-08-25' AND '2013-10-25'
    GROUP BY ALL
), flagged AS (
    SELECT *, EXISTS (
        FROM website_pageviews AS later
        WHERE later.website_session_id = carts.website_session_id AND website_pageview_id > cart_id
    ) AS clicked
    FROM carts
)
SELECT period, count(DISTINCT website_session_id) AS cart_sessions,
    count(DISTINCT website_session_id) FILTER (clicked) AS click_throughs,
    count(order_id) AS orders, sum(items_purchased)::BIGINT AS products_purchased,
    products_purchased / nullif(orders, 0) AS products_per_order,
    sum(price_usd)::DECIMAL(18, 2) AS revenue,
    revenue::DOUBLE / nullif(orders, 0) AS avg_order_value,
    revenue::DOUBLE / cart_sessions AS revenue_per_cart_session
FROM flagged LEFT JOIN web_orders USING (website_session_id)
GROUP BY period
