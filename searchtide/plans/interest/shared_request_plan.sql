SELECT kind, keyword, geo, category,
    if(kind = 'date' AND timeframe = 'today 3-m', 3, 1) AS window_months,
    count(DISTINCT watchlist_id) AS watchlist_count, min(watchlist_id) AS first_watchlist_id
FROM (SELECT *, unnest(['date', 'region']) AS kind FROM {{used_slots}})
GROUP BY ALL
