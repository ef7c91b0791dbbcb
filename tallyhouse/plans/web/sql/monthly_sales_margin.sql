SELECT year(timezone('UTC', created_at))::INT AS yr, month(timezone('UTC', created_at))::INT AS mo,
    count(*) AS orders, sum(price_usd)::DECIMAL(18, 2) AS revenue,
    sum(price_usd - cogs_usd)::DECIMAL(18, 2) AS margin
FROM web_orders
GROUP BY ALL
