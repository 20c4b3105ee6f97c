-- The by-date history after the loads of the relation date_loads.
WITH net AS {{net_date_rows}}
SELECT * FROM date_history ANTI JOIN net USING (watchlist_id, score_date)
UNION ALL BY NAME
SELECT * FROM net
