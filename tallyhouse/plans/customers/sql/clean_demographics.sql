WITH filled AS (
    SELECT * REPLACE (
        last_value(job_title IGNORE NULLS) OVER so_far AS job_title,
        last_value(job_industry_category IGNORE NULLS) OVER so_far AS job_industry_category,
        last_value(dob IGNORE NULLS) OVER so_far AS dob,
        last_value(tenure IGNORE NULLS) OVER so_far AS tenure
    )
    FROM {{demographic_records}}
    WINDOW so_far AS (ORDER BY row_no)
), dated AS (
    SELECT *, CASE WHEN dob NOT LIKE '0000%' THEN
        try_cast(regexp_extract(dob, '^\d{4}-\d\d-\d\d') AS DATE)
    END AS born
    FROM filled
)
SELECT row_no, customer_id, first_name, coalesce(last_name, first_name) AS last_name,
    CASE WHEN gender IN ('F', 'Femal', 'U') THEN 'Female' WHEN gender = 'M' THEN 'Male'
        ELSE gender END AS gender,
    past_3_years_purchases, born AS dob, job_title, job_industry_category, wealth_segment, owns_car,
    try_cast(trunc(tenure) AS BIGINT) AS tenure,
    10 * round_even((2022 - year(born) - (strftime(born, '%m%d') > '1220')::INT) / 10, 0)::INT
        AS age_class
FROM dated
WHERE coalesce(deceased_indicator, '') NOT IN ('Y', 'Yes')
