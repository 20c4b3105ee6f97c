SELECT DISTINCT watchlist_id, as_of,
    concat((as_of - INTERVAL 1 MONTH)::DATE, ' ', as_of) AS timeframe_label
FROM region_extracts
