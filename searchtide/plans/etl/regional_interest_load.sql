WITH runs AS (SELECT DATE '2023-08-31' AS as_of),
region_loads AS (SELECT *, as_of AS load_id FROM {{scored_regions}})
SELECT * FROM {{loaded_region_history}}
