-- The used slots of each watchlist, ascending.
SELECT watchlist_id, list(slot ORDER BY slot) AS slots FROM {{used_slots}} GROUP BY ALL
