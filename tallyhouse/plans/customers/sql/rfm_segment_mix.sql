SELECT tier, CASE
        WHEN least(r_score, f_score) >= 4 THEN 'Champions'
        WHEN least(r_score, f_score) >= 3 THEN 'Loyal Customers'
        WHEN r_score >= 3 THEN 'Potential Loyalists'
        WHEN f_score >= 3 THEN 'At Risk'
        ELSE 'Hibernating'
    END AS segment,
    count(*) AS customers, 100 * count(*) / sum(count(*)) OVER (PARTITION BY tier) AS tier_percent
FROM {{rfm_scores}}
GROUP BY tier, segment
