WITH date_loads AS (SELECT *, as_of AS load_id FROM {{aligned_days}})
SELECT * EXCLUDE (load_id) FROM {{loaded_date_history}}
