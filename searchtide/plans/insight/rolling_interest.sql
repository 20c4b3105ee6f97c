SELECT watchlist_id, slot, a.score_day, a.score, avg(b.score) AS week_mean,
    count(*)::INT AS week_days, a.score::INT - earlier AS week_change
FROM {{series_values}} a
LEFT JOIN (
    SELECT watchlist_id, slot, score_day + 7 AS score_day, score AS earlier FROM {{series_values}}
) USING (watchlist_id, slot, score_day)
JOIN (
    SELECT watchlist_id, slot, score_day + unnest(range(7))::INT AS score_day, score
    FROM {{series_values}}
) b USING (watchlist_id, slot, score_day)
GROUP BY ALL
