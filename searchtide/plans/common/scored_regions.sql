-- The wide by-region batch of every watchlist for each as_of of the relation runs.
WITH regions AS (
    SELECT watchlist_id, geocode, geoname, unnest((SELECT list(as_of) FROM runs)) AS as_of
    FROM watchlists w
    JOIN places p ON w.geo IS NULL OR w.geo = p.geo
), shares AS (
    SELECT watchlist_id, as_of, geocode, geoname, coalesce(slot, 0) AS slot, share,
        max(share) OVER (PARTITION BY watchlist_id, as_of, slot) AS peak
    FROM regions
    LEFT JOIN {{used_slots}} USING (watchlist_id)
    LEFT JOIN {{regional_shares}} USING (watchlist_id, as_of, geocode, geoname, keyword)
), wide AS (
    SELECT watchlist_id, as_of, geoname, geocode,
        map_from_entries(list((slot, {{peak_score}}))) AS scores
    FROM shares
    GROUP BY ALL
)
SELECT watchlist_id, as_of, geoname, geocode, unnest({{score_struct}}), strftime(as_of, '%b') AS mes
FROM wide
