-- One value per stored series and day.
SELECT watchlist_id, slot::INT AS slot, score_day, max(score) AS score
FROM (
    SELECT *, unnest({{score_list}}) AS score, unnest(range(1, 11)) AS slot FROM {{dated_history}}
)
WHERE score IS NOT NULL
GROUP BY ALL
