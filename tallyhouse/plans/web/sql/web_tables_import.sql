WITH checked (table_name, created_at, is_orphan) AS (
    SELECT 'website_sessions', created_at, false FROM website_sessions
    UNION ALL
    SELECT 'website_pageviews', created_at,
        website_session_id NOT IN (SELECT website_session_id FROM website_sessions)
    FROM website_pageviews
    UNION ALL
    SELECT 'web_orders', created_at, website_session_id IS NOT NULL
        AND website_session_id NOT IN (SELECT website_session_id FROM website_sessions)
    FROM web_orders
    UNION ALL
    SELECT 'order_items', created_at, order_id NOT IN (SELECT order_id FROM web_orders)
    FROM order_items
    UNION ALL
    SELECT 'order_item_refunds', created_at,
        order_item_id NOT IN (SELECT order_item_id FROM order_items)
    FROM order_item_refunds
)
SELECT table_name, count(created_at) AS row_count,
    timezone('UTC', min(created_at)) AS first_created_at,
    timezone('UTC', max(created_at)) AS last_created_at,
    count(*) FILTER (is_orphan) AS orphan_rows
FROM unnest([
    'website_sessions', 'website_pageviews', 'web_orders', 'order_items', 'order_item_refunds'
]) AS names (table_name)
LEFT JOIN checked USING (table_name)
GROUP BY table_name
