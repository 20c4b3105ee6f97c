WITH date_loads AS (SELECT *, as_of AS load_id FROM {{aligned_days}}),
region_loads AS (SELECT *, as_of AS load_id FROM {{aligned_regions}}),
by_date AS {{loaded_date_history}},
by_region AS {{loaded_region_history}}
SELECT * FROM {{stacked_histories}}
