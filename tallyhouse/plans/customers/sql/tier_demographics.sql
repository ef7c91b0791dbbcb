WITH best AS (SELECT * FROM {{customer_profiles}} WHERE tier = 'Diamond')
SELECT *, count(*) AS customers
FROM (
    SELECT 'age_gender' AS breakdown, age_class::VARCHAR AS value_1, gender AS value_2 FROM best
    UNION ALL SELECT 'state', state, NULL FROM best
    UNION ALL SELECT 'wealth_state', wealth_segment, state FROM best
    UNION ALL SELECT 'valuation', property_valuation::VARCHAR, NULL FROM best
    UNION ALL SELECT 'industry', job_industry_category, NULL FROM best
)
GROUP BY ALL
