WITH totals (result_name, row_count, control) AS (
    SELECT 'top_traffic_sources', count(*), sum(sessions) FROM {{top_traffic_sources}}
    UNION ALL
    SELECT 'conversion_rate', count(*), sum(sessions) FROM {{conversion_rate}}
    UNION ALL
    SELECT 'weekly_sessions', count(*), sum(sessions) FROM {{weekly_sessions}}
    UNION ALL
    SELECT 'conversion_by_device', count(*), sum(sessions) FROM {{conversion_by_device}}
    UNION ALL
    SELECT 'weekly_device_sessions', count(*), sum(desktop_sessions)
    FROM {{weekly_device_sessions}}
)
SELECT result_name, row_count, coalesce(control, 0)::BIGINT AS control_total FROM totals
