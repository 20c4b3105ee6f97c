SELECT watchlist_id, score_date, score_1, score_3, score_4 FROM date_history
