WITH totals (result_name, row_count, control) AS (
    SELECT 'monthly_sales_margin', count(*), sum(orders) FROM {{monthly_sales_margin}}
    UNION ALL
    SELECT 'product_launch_trend', count(*), sum(sessions) FROM {{product_launch_trend}}
    UNION ALL
    SELECT 'next_page_paths', count(*), sum(sessions) FROM {{next_page_paths}}
    UNION ALL
    SELECT 'product_funnel', count(*), sum(sessions) FROM {{product_funnel}}
    UNION ALL
    SELECT 'cross_sell_impact', count(*), sum(cart_sessions) FROM {{cross_sell_impact}}
    UNION ALL
    SELECT 'portfolio_expansion', count(*), sum(sessions) FROM {{portfolio_expansion}}
    UNION ALL
    SELECT 'product_refund_rates', count(*), sum(items_sold) FROM {{product_refund_rates}}
)
SELECT result_name, row_count, coalesce(control, 0)::BIGINT AS control_total FROM totals
