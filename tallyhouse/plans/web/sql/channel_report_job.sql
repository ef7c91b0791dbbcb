WITH totals (result_name, row_count, control) AS (
    SELECT 'weekly_channel_portfolio', count(*), sum(sessions) FROM {{weekly_channel_portfolio}}
    UNION ALL
    SELECT 'channel_mobile_share', count(*), sum(sessions) FROM {{channel_mobile_share}}
    UNION ALL
    SELECT 'channel_device_conversion', count(*), sum(sessions) FROM {{channel_device_conversion}}
    UNION ALL
    SELECT 'weekly_channel_device_ratio', count(*), sum(sessions)
    FROM {{weekly_channel_device_ratio}}
    UNION ALL
    SELECT 'channel_groups', count(*), sum(sessions) FROM {{channel_groups}}
    UNION ALL
    SELECT 'free_channel_ratios', count(*), sum(paid_nonbrand) FROM {{free_channel_ratios}}
    UNION ALL
    SELECT 'monthly_seasonality', count(*), sum(sessions) FROM {{monthly_seasonality}}
    UNION ALL
    SELECT 'weekly_seasonality', count(*), sum(sessions) FROM {{weekly_seasonality}}
    UNION ALL
    SELECT 'hour_weekday_pattern', count(*), sum(monday) FROM {{hour_weekday_pattern}}
)
SELECT result_name, row_count, coalesce(control, 0)::BIGINT AS control_total FROM totals
