WITH exits AS (
    SELECT website_session_id, url AS exit_page
    FROM {{dated_views}}
    QUALIFY row_number() OVER (PARTITION BY website_session_id ORDER BY view_id DESC) = 1
)
SELECT website_session_id, began AS created_at, channel_group, device_type, url AS landing_page,
    exit_page, coalesce(landing.pageviews, 0) AS pageviews,
    coalesce(landing.pageviews = 1, false) AS bounced, count(order_id) AS orders,
    coalesce(sum(price_usd), 0)::DECIMAL(18, 2) AS revenue
FROM {{dated_sessions}}
LEFT JOIN {{landing_views}} AS landing USING (website_session_id)
LEFT JOIN exits USING (website_session_id)
LEFT JOIN web_orders USING (website_session_id)
GROUP BY ALL
