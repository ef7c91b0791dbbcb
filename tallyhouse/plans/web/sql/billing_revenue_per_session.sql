WITH exposures AS (
    SELECT DISTINCT url, website_session_id
    FROM {{dated_views}}
    WHERE url IN ('/billing', '/billing-2') AND viewed BETWEEN '2012-09-10' AND '2012-11-10'
)
SELECT url AS billing_page, count(DISTINCT website_session_id) AS sessions,
    sum(price_usd)::DECIMAL(18, 2) AS revenue, revenue::DOUBLE / sessions AS revenue_per_session
FROM exposures LEFT JOIN web_orders USING (website_session_id)
GROUP BY url
