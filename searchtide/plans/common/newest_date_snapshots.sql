-- For each by-date key, the distinct storable rows of its newest snapshot.
SELECT DISTINCT watchlist_id, score_date, COLUMNS('^score_\d+$')::SMALLINT, as_of, batch_id
FROM date_batches
WHERE score_date IS NOT NULL AND NOT {{bad_date_row}}
QUALIFY rank() OVER (PARTITION BY watchlist_id, score_date ORDER BY as_of DESC, batch_id DESC) = 1
