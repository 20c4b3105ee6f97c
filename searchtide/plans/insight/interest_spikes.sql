SELECT *, median(score::DOUBLE) OVER earlier AS baseline
FROM {{series_values}}
WINDOW earlier AS (
    PARTITION BY watchlist_id, slot ORDER BY score_day
    RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY count(*) OVER earlier >= 14 AND score >= 3 * baseline AND score >= baseline + 20
