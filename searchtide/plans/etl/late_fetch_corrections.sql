WITH first_pass AS (
    WITH series_extracts AS (
        FROM main.series_extracts
        QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY watchlist_id, as_of, keyword)
    ), date_loads AS (SELECT *, as_of AS load_id FROM {{aligned_days}})
    SELECT * EXCLUDE (load_id), -1 AS copies FROM {{loaded_date_history}}
), second_pass AS (
    WITH date_loads AS (SELECT *, as_of AS load_id FROM {{aligned_days}})
    SELECT * EXCLUDE (load_id), 1 AS copies FROM {{loaded_date_history}}
)
SELECT * EXCLUDE (copies), sum(copies)::BIGINT AS row_change
FROM (FROM first_pass UNION ALL FROM second_pass)
GROUP BY ALL
HAVING row_change <> 0
