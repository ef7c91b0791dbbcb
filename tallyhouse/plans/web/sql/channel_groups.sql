SELECT channel_group, utm_source, utm_campaign, http_referer, count(*) AS sessions
FROM {{dated_sessions}}
GROUP BY ALL
