SELECT yr, mo,
    count(DISTINCT website_session_id) FILTER (device_type = 'mobile') AS mobile_sessions,
    count(order_id) FILTER (device_type = 'mobile') AS mobile_orders,
    round(10000 * mobile_orders / nullif(mobile_sessions, 0)) / 100 AS mobile_percent,
    count(DISTINCT website_session_id) FILTER (device_type = 'desktop') AS desktop_sessions,
    count(order_id) FILTER (device_type = 'desktop') AS desktop_orders,
    round(10000 * desktop_orders / nullif(desktop_sessions, 0)) / 100 AS desktop_percent
FROM {{paid_sessions}} LEFT JOIN web_orders USING (website_session_id)
GROUP BY yr, mo
