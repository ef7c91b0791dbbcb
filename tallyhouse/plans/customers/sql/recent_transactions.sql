SELECT * FROM {{clean_transactions}}
WHERE transaction_date BETWEEN '2017-10-01' AND '2017-12-30'
ORDER BY transaction_date DESC
