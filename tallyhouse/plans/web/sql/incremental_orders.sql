WITH rates AS (
    SELECT landing_page, orders / sessions AS rate FROM {{landing_conversion_test}}
), eligible AS (
    SELECT website_session_id FROM {{paid_sessions}} WHERE began < '2012-11-27'
), last_control AS (
    SELECT max(website_session_id) AS id
    FROM eligible JOIN {{dated_views}} USING (website_session_id)
    WHERE url = '/home'
), figures AS (
    SELECT (SELECT rate FROM rates WHERE landing_page = '/home') AS control_rate,
        (SELECT rate FROM rates WHERE landing_page = '/lander-1') AS test_rate,
        (SELECT count(*) FROM eligible WHERE website_session_id > id) AS sessions_since,
        id AS last_control_session_id
    FROM last_control
)
SELECT control_rate, test_rate, test_rate - control_rate AS lift, sessions_since,
    last_control_session_id, lift * sessions_since AS incremental_orders,
    incremental_orders / 4 AS orders_per_month
FROM figures
