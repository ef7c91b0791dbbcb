WITH firsts AS (
    SELECT website_session_id, url AS product_page, min(view_id) AS first_id
    FROM {{funnel_views}}
    WHERE step = 'product_page'
    GROUP BY ALL
)
SELECT product_page, count(DISTINCT firsts.website_session_id) AS sessions,
    count(DISTINCT later.website_session_id) FILTER (step = 'cart') AS to_cart,
    count(DISTINCT later.website_session_id) FILTER (step = 'shipping') AS to_shipping,
    count(DISTINCT later.website_session_id) FILTER (step = 'billing') AS to_billing,
    count(DISTINCT later.website_session_id) FILTER (step = 'thank_you') AS to_thank_you,
    100 * to_cart / sessions AS cart_percent,
    100 * to_shipping / nullif(to_cart, 0) AS shipping_percent,
    100 * to_billing / nullif(to_shipping, 0) AS billing_percent,
    100 * to_thank_you / nullif(to_billing, 0) AS thank_you_percent
FROM firsts LEFT JOIN {{funnel_views}} AS later
    ON later.website_session_id = firsts.website_session_id AND view_id > first_id
GROUP BY product_page
