SELECT * FROM {{aligned_days}}
