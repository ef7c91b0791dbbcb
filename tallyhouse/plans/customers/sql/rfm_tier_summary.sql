SELECT tier, count(*) AS customers, sum(monetary)::DECIMAL(18, 2) AS profit,
    100 * count(*) / sum(count(*)) OVER () AS customer_percent,
    100 * sum(monetary)::DOUBLE / nullif(sum(sum(monetary)) OVER (), 0)::DOUBLE AS profit_percent
FROM {{rfm_scores}}
GROUP BY tier
