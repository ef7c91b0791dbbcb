WITH traits AS (
    SELECT *, (age_class IN (40, 50))::INT
        + (job_industry_category IN ('Manufacturing', 'Financial Services', 'Health'))::INT
        + (wealth_segment = 'Mass Customers' AND state = 'NSW')::INT
        + (property_valuation BETWEEN 7 AND 10)::INT AS met
    FROM {{clean_prospects}}
)
SELECT * EXCLUDE (met), met = 4 AS meets_all FROM traits WHERE met > 0
