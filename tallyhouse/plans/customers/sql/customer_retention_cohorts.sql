WITH dated AS (
    SELECT *,
        date_trunc('month', min(transaction_date) OVER (PARTITION BY customer_id))::DATE
            AS cohort_month
    FROM {{clean_transactions}}
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers FROM dated GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, transaction_date)::INT AS months_since,
    cohort_customers, count(DISTINCT customer_id) AS active_customers, count(*) AS transactions,
    sum(list_price - standard_cost) AS profit, active_customers / cohort_customers AS retention_rate
FROM dated JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
