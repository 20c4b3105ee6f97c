WITH relabelled AS (
    SELECT * REPLACE (
        CASE
            WHEN mes IN ('Sep', 'Oct', 'Nov', 'Dec') THEN strftime(strptime(mes, '%b'), '2022-%m')
            WHEN mes IN ('Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug')
                THEN strftime(strptime(mes, '%b'), '2023-%m')
            ELSE mes
        END AS mes
    )
    FROM region_history
), region_loads AS (
    SELECT * REPLACE (strftime(as_of, '%Y-%m') AS mes), batch_id AS load_id FROM region_batches
)
SELECT *
FROM (WITH region_history AS (SELECT * FROM relabelled) SELECT * FROM {{loaded_region_history}})
