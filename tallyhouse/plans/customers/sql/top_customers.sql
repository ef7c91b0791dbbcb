SELECT (row_number() OVER (ORDER BY monetary DESC, customer_id))::INT AS place, *
FROM {{rfm_metrics}}
ORDER BY place
LIMIT 10
