SELECT DISTINCT watchlist_id, {{window_start}} AS window_start, as_of AS window_end
FROM series_extracts
JOIN watchlists USING (watchlist_id)
