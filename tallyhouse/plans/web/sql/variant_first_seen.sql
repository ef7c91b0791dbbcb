SELECT pageview_url, min(viewed) AS first_created_at, min(view_id) AS first_pageview_id
FROM (VALUES ('/lander-1'), ('/billing-2')) AS variants (pageview_url)
LEFT JOIN {{dated_views}} ON url = pageview_url
GROUP BY pageview_url
