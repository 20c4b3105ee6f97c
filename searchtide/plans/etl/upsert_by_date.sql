WITH date_loads AS (SELECT *, batch_id AS load_id FROM date_batches)
SELECT * EXCLUDE (load_id) FROM {{loaded_date_history}}
