WITH figures AS (
    SELECT max(revenue_per_session) FILTER (billing_page = '/billing') AS control_revenue,
        max(revenue_per_session) FILTER (billing_page = '/billing-2') AS test_revenue,
        test_revenue - control_revenue AS lift,
        (
            SELECT count(*) FROM {{dated_views}}
            WHERE url IN ('/billing', '/billing-2') AND viewed BETWEEN '2012-10-27' AND '2012-11-27'
        ) AS billing_pageviews
    FROM {{billing_revenue_per_session}}
)
SELECT *, lift * billing_pageviews AS monthly_value FROM figures
