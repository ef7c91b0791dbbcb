-- Sessions with lower-cased text, calendar fields and channel group.
SELECT *, CASE
    WHEN utm_source IS NULL
        AND http_referer IN ('https://www.gsearch.example', 'https://www.bsearch.example')
        THEN 'organic_search'
    WHEN utm_campaign = 'brand' THEN 'paid_brand'
    WHEN utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
    WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
END AS channel_group
FROM (
    SELECT website_session_id, timezone('UTC', created_at) AS began,
        began::DATE AS day, year(began)::INT AS yr, month(began)::INT AS mo,
        strftime(began, '%U')::INT AS week_no,
        lower(utm_source) AS utm_source, lower(utm_campaign) AS utm_campaign,
        lower(http_referer) AS http_referer, lower(device_type) AS device_type
    FROM website_sessions
)
