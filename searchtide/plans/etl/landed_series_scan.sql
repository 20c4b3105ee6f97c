SELECT fetch_id, watchlist_id, as_of, keyword, series_ts::DATE AS score_day, score, is_partial
FROM series_extracts
SEMI JOIN {{used_slots}} USING (watchlist_id, keyword)
