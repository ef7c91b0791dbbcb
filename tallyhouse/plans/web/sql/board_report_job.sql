WITH totals (result_name, row_count, control) AS (
    SELECT 'monthly_conversion', count(*), sum(sessions) FROM {{monthly_conversion}}
    UNION ALL
    SELECT 'monthly_campaign_split', count(*), sum(nonbrand_sessions)
    FROM {{monthly_campaign_split}}
    UNION ALL
    SELECT 'monthly_device_split', count(*), sum(mobile_sessions) FROM {{monthly_device_split}}
    UNION ALL
    SELECT 'monthly_channel_sessions', count(*), sum(gsearch_sessions)
    FROM {{monthly_channel_sessions}}
    UNION ALL
    SELECT 'landing_conversion_test', count(*), sum(sessions) FROM {{landing_conversion_test}}
    UNION ALL
    SELECT 'incremental_orders', count(*), sum(sessions_since) FROM {{incremental_orders}}
    UNION ALL
    SELECT 'funnel_by_landing', count(*), sum(sessions) FROM {{funnel_by_landing}}
    UNION ALL
    SELECT 'billing_revenue_per_session', count(*), sum(sessions)
    FROM {{billing_revenue_per_session}}
    UNION ALL
    SELECT 'billing_test_value', count(*), sum(billing_pageviews) FROM {{billing_test_value}}
)
SELECT result_name, row_count, coalesce(control, 0)::BIGINT AS control_total FROM totals
