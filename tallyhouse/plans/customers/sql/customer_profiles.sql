WITH people AS (
    SELECT * FROM {{clean_demographics}}
    WHERE customer_id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY customer_id)
), homes AS (
    SELECT * FROM {{clean_addresses}} QUALIFY row_no = max(row_no) OVER (PARTITION BY customer_id)
)
SELECT customer_id, gender, age_class, job_industry_category, wealth_segment, owns_car, tenure,
    past_3_years_purchases, state, property_valuation, recency_days, frequency, monetary, tier
FROM people LEFT JOIN homes USING (customer_id) LEFT JOIN {{rfm_scores}} USING (customer_id)
