WITH totals (result_name, row_count, control) AS (
    SELECT 'top_pages', count(*), sum(sessions) FROM {{top_pages}}
    UNION ALL
    SELECT 'top_entry_pages', count(*), sum(sessions) FROM {{top_entry_pages}}
    UNION ALL
    SELECT 'bounce_rate', count(*), sum(sessions) FROM {{bounce_rate}}
    UNION ALL
    SELECT 'variant_first_seen', count(*), sum(first_pageview_id) FROM {{variant_first_seen}}
    UNION ALL
    SELECT 'landing_bounce_test', count(*), sum(sessions) FROM {{landing_bounce_test}}
    UNION ALL
    SELECT 'landing_weekly_trend', count(*), sum(sessions) FROM {{landing_weekly_trend}}
    UNION ALL
    SELECT 'conversion_funnel', count(*), sum(sessions) FROM {{conversion_funnel}}
    UNION ALL
    SELECT 'billing_test_conversion', count(*), sum(sessions) FROM {{billing_test_conversion}}
)
SELECT result_name, row_count, coalesce(control, 0)::BIGINT AS control_total FROM totals
