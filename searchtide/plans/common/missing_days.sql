-- The days that each watchlist lacks between its first stored day and the end of the history.
SELECT *
FROM (
    SELECT watchlist_id, first_day + unnest(range(DATE '2023-08-21' - first_day))::INT AS score_day
    FROM (SELECT watchlist_id, min(score_day) AS first_day FROM {{dated_history}} GROUP BY ALL)
)
ANTI JOIN {{dated_history}} USING (watchlist_id, score_day)
