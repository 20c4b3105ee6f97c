-- The by-region history after the loads of the relation region_loads.
WITH net AS (
    SELECT watchlist_id, geoname, geocode, COLUMNS('^score_\d+$')::SMALLINT, mes
    FROM (
        SELECT * FROM region_loads
        QUALIFY NOT bool_or({{bad_region_row}}) OVER (PARTITION BY watchlist_id, load_id)
    )
    QUALIFY geocode IS NULL OR mes IS NULL
        OR load_id = max(load_id) OVER (PARTITION BY watchlist_id, geocode, mes)
)
SELECT * FROM region_history ANTI JOIN net USING (watchlist_id, geocode, mes)
UNION ALL
SELECT * FROM net
