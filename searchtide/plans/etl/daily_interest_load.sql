WITH runs AS (SELECT DATE '2023-08-31' AS as_of),
date_loads AS (SELECT *, as_of AS load_id FROM {{scored_days}})
SELECT * EXCLUDE (load_id) FROM {{loaded_date_history}}
