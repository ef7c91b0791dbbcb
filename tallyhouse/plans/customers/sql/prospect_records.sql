-- The raw rows without junk columns, and with empty text and NaN as null.
SELECT row_no, past_3_years_purchases, postcode, property_valuation, list_rank,
    if(isnan(tenure), NULL, tenure) AS tenure,
    nullif(COLUMNS('_name$|^job_|^(gender|dob|wealth_segment|deceased_indicator|owns_car)$'), ''),
    nullif(COLUMNS('^(address|state|country)$'), '')
FROM prospects
