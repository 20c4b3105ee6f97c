SELECT watchlist_id, keyword, geoname, geocode, mes, score_1::BIGINT AS score, batch_id, as_of
FROM (SELECT * FROM region_history UNION ALL BY NAME SELECT * FROM region_batches)
JOIN {{used_slots}} USING (watchlist_id)
WHERE slot = 1
