SELECT watchlist_id, geoname AS geoName, geocode AS geoCode, COLUMNS('^score_\d+$'), mes AS Mes
FROM region_batches
