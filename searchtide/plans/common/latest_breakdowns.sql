-- The distinct rows of each keyword's last fetch in each by-region run.
SELECT DISTINCT * FROM region_extracts
QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY watchlist_id, as_of, keyword)
