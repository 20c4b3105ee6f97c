SELECT DISTINCT batch_id, watchlist_id, as_of, mes, strftime(as_of, '%b') AS run_month
FROM region_batches
