WITH linked AS (
    SELECT *, if(viewed < '2013-01-06', 'pre', 'post') AS period,
        lead(url) OVER (PARTITION BY website_session_id ORDER BY view_id) AS next_page
    FROM {{dated_views}}
), anchors AS (
    SELECT * FROM linked
    WHERE url = '/products' AND viewed BETWEEN '2012-10-06' AND '2013-04-06'
    QUALIFY row_number() OVER (PARTITION BY website_session_id, period ORDER BY view_id) = 1
)
SELECT period, count(*) AS sessions, count(next_page) AS with_next_page,
    with_next_page / sessions AS next_page_rate,
    count(*) FILTER (next_page = '/product/otter') AS to_product_one,
    round(10000 * to_product_one / sessions) / 100 AS product_one_percent,
    count(*) FILTER (next_page = '/product/heron') AS to_product_two,
    round(10000 * to_product_two / sessions) / 100 AS product_two_percent
FROM anchors
GROUP BY period
