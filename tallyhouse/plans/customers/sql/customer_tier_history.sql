WITH clean AS (
    FROM {{clean_transactions}}
), months AS (
    SELECT date_trunc('month', transaction_date)::DATE AS valid_from, max(transaction_date) AS as_of
    FROM clean GROUP BY ALL
), metrics AS (
    SELECT valid_from, customer_id, min(as_of - transaction_date) AS recency, count(*) AS frequency,
        sum(list_price - standard_cost) AS monetary
    FROM months JOIN clean ON transaction_date <= as_of
    GROUP BY ALL
), sorted AS (
    SELECT valid_from, list(recency ORDER BY recency) AS r, list(frequency ORDER BY frequency) AS f,
        list(monetary ORDER BY monetary) AS m, count(*) AS n
    FROM metrics GROUP BY ALL
), cuts AS (
    SELECT valid_from, r[place] AS r, f[place] AS f, m[place] AS m
    FROM (SELECT *, 1 + unnest([1, 2, 3, 4]) * (n - 1) // 5 AS place FROM sorted)
), scored AS (
    SELECT customer_id, valid_from,
        7 - count_if(recency > r) + count_if(frequency > f) + count_if(monetary > m) AS points,
        ['Bronze', 'Silver', 'Gold', 'Platinum', 'Diamond'][round(points / 3)::INT] AS tier
    FROM metrics JOIN cuts USING (valid_from)
    GROUP BY 1, 2
), changes AS (
    SELECT *, lag(tier) OVER (PARTITION BY customer_id ORDER BY valid_from) AS previous_tier
    FROM scored
    QUALIFY tier IS DISTINCT FROM previous_tier
)
SELECT customer_id, valid_from,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
    tier, previous_tier
FROM changes
