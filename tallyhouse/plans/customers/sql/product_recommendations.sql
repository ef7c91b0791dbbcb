WITH owned AS (
    SELECT DISTINCT customer_id, product_id FROM {{clean_transactions}}
), affinities AS (
    SELECT a.product_id AS owned_id, b.product_id, count(*) AS affinity
    FROM owned AS a JOIN owned AS b USING (customer_id)
    GROUP BY ALL
), scores AS (
    SELECT customer_id, affinities.product_id, sum(affinity)::BIGINT AS score
    FROM owned JOIN affinities ON owned.product_id = owned_id
    GROUP BY ALL
)
SELECT customer_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id))::INT AS place,
    product_id, score
FROM scores ANTI JOIN owned USING (customer_id, product_id)
QUALIFY place <= 3
