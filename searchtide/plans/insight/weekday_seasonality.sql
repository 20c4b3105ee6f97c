SELECT watchlist_id, slot, isodow(score_day)::INT AS weekday_no, count(*) AS day_count,
    avg(score / trend) AS seasonal_index
FROM (
    SELECT *, avg(score) OVER week AS trend
    FROM {{series_values}}
    WINDOW week AS (
        PARTITION BY watchlist_id, slot ORDER BY score_day
        RANGE BETWEEN INTERVAL 3 DAY PRECEDING AND INTERVAL 3 DAY FOLLOWING
    )
    QUALIFY count(*) OVER week = 7 AND trend > 0
)
GROUP BY ALL
