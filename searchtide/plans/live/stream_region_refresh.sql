WITH winners AS (
    SELECT DISTINCT watchlist_id, geoname, geocode, COLUMNS('^score_\d+$')::SMALLINT, mes,
        as_of, batch_id
    FROM region_batches
    WHERE geocode IS NOT NULL AND mes IS NOT NULL AND NOT {{bad_region_row}}
    QUALIFY rank() OVER (
        PARTITION BY watchlist_id, geocode, mes ORDER BY as_of DESC, batch_id DESC
    ) = 1
)
SELECT * FROM region_history ANTI JOIN winners USING (watchlist_id, geocode, mes)
UNION ALL BY NAME
SELECT * FROM winners
