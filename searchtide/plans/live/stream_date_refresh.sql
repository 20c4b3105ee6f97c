WITH winners AS {{newest_date_snapshots}}
SELECT * FROM date_history ANTI JOIN winners USING (watchlist_id, score_date)
UNION ALL BY NAME
SELECT * FROM winners
