WITH steps AS (
    SELECT split_part(url, '?', 1) AS page,
        lead(page) OVER (PARTITION BY website_session_id ORDER BY view_id) AS next_page
    FROM {{dated_views}}
    WHERE url IS NOT NULL
)
SELECT page, next_page, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
FROM steps
GROUP BY page, next_page
