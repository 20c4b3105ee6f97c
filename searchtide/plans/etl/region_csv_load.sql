WITH region_loads AS (SELECT * FROM {{file_rows}} WHERE kind = 'region')
SELECT * FROM {{loaded_region_history}}
