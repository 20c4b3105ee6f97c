SELECT * FROM date_history ANTI JOIN date_batches USING (watchlist_id, score_date)
