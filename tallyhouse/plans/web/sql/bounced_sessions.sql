SELECT website_session_id, website_session_id AS bounced_id
FROM website_pageviews
GROUP BY website_session_id
HAVING count(*) = 1
