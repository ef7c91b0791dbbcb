SELECT * REPLACE (
    CASE state WHEN 'New South Wales' THEN 'NSW' WHEN 'Victoria' THEN 'VIC' ELSE state END AS state
)
FROM {{address_records}}
