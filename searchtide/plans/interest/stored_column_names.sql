SELECT *, NOT bool_or(collides OR keyword = '') OVER (PARTITION BY watchlist_id) AS list_ok
FROM (
    SELECT watchlist_id, slot, keyword, replace(keyword, ' ', '_') AS column_name,
        lower(column_name) IN ('date', 'geoname', 'geocode', 'mes')
            OR count(*) OVER (PARTITION BY watchlist_id, lower(column_name)) > 1 AS collides
    FROM {{used_slots}}
)
