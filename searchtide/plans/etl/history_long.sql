SELECT watchlist_id, slot, score_day, keyword, score
FROM {{series_values}}
JOIN {{used_slots}} USING (watchlist_id, slot)
