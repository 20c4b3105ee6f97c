SELECT * EXCLUDE (score_day), count(*) OVER same_key AS stored_rows,
    count(DISTINCT {{score_list}}) OVER same_key > 1 AS had_conflict
FROM {{dated_history}}
WINDOW same_key AS (PARTITION BY watchlist_id, score_date)
QUALIFY row_number() OVER (
    PARTITION BY watchlist_id, score_date
    ORDER BY list_count({{score_list}}) DESC,
        [coalesce(s::INT, -32769) FOR s IN {{score_list}}] DESC
) = 1
