WITH typed AS (
    SELECT row_no, first_name, coalesce(last_name, first_name) AS last_name, gender,
        past_3_years_purchases, try_cast(regexp_extract(dob, '^\d{4}-\d\d-\d\d') AS DATE) AS dob,
        job_title, job_industry_category, wealth_segment, deceased_indicator, owns_car, tenure,
        address, postcode, state, country, property_valuation, list_rank
    FROM {{prospect_records}}
)
SELECT *, 10 * round_even((2022 - year(dob) - (strftime(dob, '%m%d') > '1220')::INT) / 10, 0)::INT
    AS age_class
FROM (FROM typed WHERE COLUMNS(*) IS NOT NULL)
WHERE year(dob) >= 1
