SELECT * FROM date_history
UNION ALL
SELECT watchlist_id, score_date, COLUMNS('^score_\d+$')::SMALLINT
FROM date_batches
WHERE NOT {{bad_date_row}}
