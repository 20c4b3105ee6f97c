WITH missing AS (
    SELECT *,
        score_day - row_number() OVER (PARTITION BY watchlist_id ORDER BY score_day)::INT AS gap
    FROM {{missing_days}}
)
SELECT watchlist_id, min(score_day) AS gap_start, max(score_day) AS gap_end,
    count(*)::INT AS missing_days, gap_end = DATE '2023-08-20' AS is_open
FROM missing
GROUP BY watchlist_id, gap
