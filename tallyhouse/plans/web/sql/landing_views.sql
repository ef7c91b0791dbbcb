-- Each session's first view, with the session's number of views.
SELECT *, count(*) OVER (PARTITION BY website_session_id) AS pageviews
FROM {{dated_views}}
QUALIFY row_number() OVER (PARTITION BY website_session_id ORDER BY view_id) = 1
