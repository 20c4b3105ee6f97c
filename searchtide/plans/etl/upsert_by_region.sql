WITH region_loads AS (SELECT *, batch_id AS load_id FROM region_batches)
SELECT * FROM {{loaded_region_history}}
