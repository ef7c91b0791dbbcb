WITH visits AS (
    SELECT list(step) AS steps, CASE
        WHEN bool_or(url = '/home') THEN 'saw_home_page'
        WHEN bool_or(url = '/lander-1') THEN 'saw_lander_page'
        ELSE 'not_identify'
    END AS segment
    FROM {{paid_sessions}} JOIN {{funnel_views}} USING (website_session_id)
    WHERE began BETWEEN '2012-06-19' AND '2012-07-28'
        AND view_id >= (SELECT min(view_id) FROM {{dated_views}} WHERE url = '/lander-1')
    GROUP BY website_session_id
)
SELECT segment, count(*) AS sessions,
    count(*) FILTER ('products' IN steps) AS to_products,
    count(*) FILTER ('product_page' IN steps) AS to_product_page,
    count(*) FILTER ('cart' IN steps) AS to_cart,
    count(*) FILTER ('shipping' IN steps) AS to_shipping,
    count(*) FILTER ('billing' IN steps) AS to_billing,
    count(*) FILTER ('thank_you' IN steps) AS to_thank_you,
    round(10000 * to_products / sessions) / 100 AS landing_click_percent,
    round(10000 * to_product_page / nullif(to_products, 0)) / 100 AS products_click_percent,
    round(10000 * to_cart / nullif(to_product_page, 0)) / 100 AS product_page_click_percent,
    round(10000 * to_shipping / nullif(to_cart, 0)) / 100 AS cart_click_percent,
    round(10000 * to_billing / nullif(to_shipping, 0)) / 100 AS shipping_click_percent,
    round(10000 * to_thank_you / nullif(to_billing, 0)) / 100 AS billing_click_percent
FROM visits
GROUP BY segment
