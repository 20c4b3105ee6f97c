WITH date_loads AS (SELECT * FROM {{file_rows}} WHERE kind = 'date')
SELECT * EXCLUDE (load_id) FROM {{loaded_date_history}}
