-- The distinct rows of each keyword's last fetch in each by-date run.
SELECT DISTINCT * FROM series_extracts
QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY watchlist_id, as_of, keyword)
