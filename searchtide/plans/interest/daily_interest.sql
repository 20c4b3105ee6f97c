WITH runs AS (SELECT DATE '2023-08-31' AS as_of)
SELECT * FROM {{scored_days}}
