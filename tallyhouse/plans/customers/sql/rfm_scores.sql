WITH metrics AS (
    FROM {{rfm_metrics}}
), sorted AS (
    SELECT list(recency_days ORDER BY recency_days) AS r, list(frequency ORDER BY frequency) AS f,
        list(monetary ORDER BY monetary) AS m, count(*) AS n
    FROM metrics
), cuts AS (
    SELECT r[place] AS r, f[place] AS f, m[place] AS m
    FROM (SELECT *, 1 + unnest([1, 2, 3, 4]) * (n - 1) // 5 AS place FROM sorted)
), scored AS (
    SELECT *, 5 - (SELECT count(*) FROM cuts WHERE recency_days > r)::INT AS r_score,
        1 + (SELECT count(*) FROM cuts WHERE frequency > f)::INT AS f_score,
        1 + (SELECT count(*) FROM cuts WHERE monetary > m)::INT AS m_score
    FROM metrics
)
SELECT *, concat(r_score, f_score, m_score) AS rfm_code,
    (r_score + f_score + m_score) / 3 AS mean_score,
    ['Bronze', 'Silver', 'Gold', 'Platinum', 'Diamond'][round(mean_score)::INT] AS tier
FROM scored
