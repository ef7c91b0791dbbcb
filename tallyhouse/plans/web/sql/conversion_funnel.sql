SELECT count(DISTINCT website_session_id) AS sessions,
    count(DISTINCT website_session_id) FILTER (step = 'products') AS to_products,
    count(DISTINCT website_session_id) FILTER (step = 'product_page') AS to_product_page,
    count(DISTINCT website_session_id) FILTER (step = 'cart') AS to_cart,
    count(DISTINCT website_session_id) FILTER (step = 'shipping') AS to_shipping,
    count(DISTINCT website_session_id) FILTER (step = 'billing') AS to_billing,
    count(DISTINCT website_session_id) FILTER (step = 'thank_you') AS to_thank_you,
    to_products / nullif(sessions, 0) AS landing_click_rate,
    to_product_page / nullif(to_products, 0) AS products_click_rate,
    to_cart / nullif(to_product_page, 0) AS product_page_click_rate,
    to_shipping / nullif(to_cart, 0) AS cart_click_rate,
    to_billing / nullif(to_shipping, 0) AS shipping_click_rate,
    to_thank_you / nullif(to_billing, 0) AS billing_click_rate
FROM {{paid_sessions}} JOIN {{funnel_views}} USING (website_session_id)
