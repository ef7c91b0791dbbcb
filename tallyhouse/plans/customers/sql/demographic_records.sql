-- The raw rows with empty text and NaN as null.
SELECT * REPLACE (
    nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
    nullif(gender, '') AS gender, nullif(dob, '') AS dob, nullif(job_title, '') AS job_title,
    nullif(job_industry_category, '') AS job_industry_category,
    nullif(wealth_segment, '') AS wealth_segment,
    nullif(deceased_indicator, '') AS deceased_indicator, nullif(owns_car, '') AS owns_car,
    if(isnan(tenure), NULL, tenure) AS tenure, nullif(default_text, '') AS default_text
)
FROM customer_demographics
