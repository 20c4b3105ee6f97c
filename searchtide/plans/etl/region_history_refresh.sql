WITH region_loads AS (SELECT *, as_of AS load_id FROM {{aligned_regions}})
SELECT * FROM {{loaded_region_history}}
