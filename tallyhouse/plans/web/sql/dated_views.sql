-- Views with a lower-cased URL and their UTC time.
SELECT website_pageview_id AS view_id, website_session_id,
    timezone('UTC', created_at) AS viewed, lower(pageview_url) AS url
FROM website_pageviews
