-- The relations by_date and by_region as one table.
SELECT 'date' AS dataset, watchlist_id, score_date AS period_label,
    NULL::VARCHAR AS geoname, NULL::VARCHAR AS geocode, COLUMNS('^score_\d+$')
FROM by_date
UNION ALL
SELECT 'region', watchlist_id, mes, geoname, geocode, COLUMNS('^score_\d+$') FROM by_region
