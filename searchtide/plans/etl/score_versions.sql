WITH reports AS (
    SELECT watchlist_id, score_date, slot::INT AS slot, batch_id, max(score) AS score
    FROM (SELECT *, unnest({{score_list}}) AS score, unnest(range(1, 11)) AS slot FROM date_batches)
    WHERE score_date IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM reports
    QUALIFY score IS DISTINCT FROM
        lag(score) OVER (PARTITION BY watchlist_id, score_date, slot ORDER BY batch_id)
)
SELECT watchlist_id, score_date, slot, batch_id AS from_batch,
    lead(batch_id) OVER (PARTITION BY watchlist_id, score_date, slot ORDER BY batch_id) AS to_batch,
    score
FROM changes
