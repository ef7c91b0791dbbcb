SELECT yr, mo,
    count(DISTINCT website_session_id) FILTER (utm_campaign = 'nonbrand') AS nonbrand_sessions,
    count(order_id) FILTER (utm_campaign = 'nonbrand') AS nonbrand_orders,
    round(10000 * nonbrand_orders / nullif(nonbrand_sessions, 0)) / 100 AS nonbrand_percent,
    count(DISTINCT website_session_id) FILTER (utm_campaign = 'brand') AS brand_sessions,
    count(order_id) FILTER (utm_campaign = 'brand') AS brand_orders,
    round(10000 * brand_orders / nullif(brand_sessions, 0)) / 100 AS brand_percent
FROM {{dated_sessions}} LEFT JOIN web_orders USING (website_session_id)
WHERE utm_source = 'gsearch' AND utm_campaign IN ('nonbrand', 'brand')
GROUP BY yr, mo
