WITH described AS (
    SELECT age_class::VARCHAR AS age_class, job_industry_category, wealth_segment, state,
        property_valuation::VARCHAR AS property_valuation
    FROM {{targeted_prospects}}
)
SELECT name AS dimension, value AS dimension_value, count(*) AS prospect_count
FROM (UNPIVOT described ON COLUMNS(*))
GROUP BY ALL
