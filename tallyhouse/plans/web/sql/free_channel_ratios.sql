SELECT yr, mo,
    count(*) FILTER (channel_group = 'paid_nonbrand') AS paid_nonbrand,
    count(*) FILTER (channel_group = 'paid_brand') AS paid_brand,
    count(*) FILTER (channel_group = 'organic_search') AS organic_search,
    count(*) FILTER (channel_group = 'direct_type_in') AS direct_type_in,
    round(10000 * paid_brand / nullif(paid_nonbrand, 0)) / 100 AS brand_percent,
    round(10000 * organic_search / nullif(paid_nonbrand, 0)) / 100 AS organic_percent,
    round(10000 * direct_type_in / nullif(paid_nonbrand, 0)) / 100 AS direct_percent
FROM {{dated_sessions}}
GROUP BY yr, mo
