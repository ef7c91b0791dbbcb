WITH exposures AS (
    SELECT *, website_session_id IN (SELECT website_session_id FROM web_orders) AS converted
    FROM (FROM {{landing_test_sessions}} UNION ALL FROM {{billing_test_sessions}})
), arms AS (
    SELECT test_name,
        count(*) FILTER (url = old_page) AS control_sessions,
        count(*) FILTER (url = old_page AND converted) AS control_converted,
        count(*) FILTER (url = new_page) AS test_sessions,
        count(*) FILTER (url = new_page AND converted) AS test_converted,
        (control_converted + test_converted) / nullif(control_sessions + test_sessions, 0) AS p
    FROM (VALUES ('landing', '/home', '/lander-1'), ('billing', '/billing', '/billing-2'))
        AS tests (test_name, old_page, new_page)
    LEFT JOIN exposures ON url IN (old_page, new_page)
    GROUP BY test_name
)
SELECT * EXCLUDE (p),
    CASE WHEN control_sessions > 0 AND test_sessions > 0 AND p > 0 AND p < 1 THEN
        (test_converted / test_sessions - control_converted / control_sessions)
        / sqrt(p * (1 - p) * (1 / control_sessions + 1 / test_sessions))
    END AS z_score,
    coalesce(abs(z_score) > 1.96, false) AS significant
FROM arms
