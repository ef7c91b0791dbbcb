SELECT * FROM {{typed_flights}} LEFT JOIN airport_rows ON far_end = nullif(c5, '')
WHERE direction IN ('arrival', 'departure')
