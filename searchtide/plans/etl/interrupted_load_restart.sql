WITH date_loads AS (SELECT *, batch_id AS load_id FROM date_batches)
SELECT * RENAME (load_id AS loaded_by) FROM {{loaded_date_history}}
