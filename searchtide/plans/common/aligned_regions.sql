-- Each run's breakdowns joined on region name, one used slot after another.
WITH RECURSIVE cells AS (
    SELECT watchlist_id, as_of, geoname, geocode, slot, score,
        list_position(slots, slot) AS step, len(slots) AS steps
    FROM {{latest_breakdowns}}
    JOIN {{used_slots}} USING (watchlist_id, keyword)
    JOIN {{slot_lists}} USING (watchlist_id)
    WHERE geoname IS NOT NULL
), joined AS (
    SELECT watchlist_id, as_of, geoname, geocode, step, steps, map([slot], [score]) AS scores
    FROM cells
    WHERE step = 1
    UNION ALL
    SELECT watchlist_id, as_of, geoname, j.geocode, c.step, c.steps,
        map_concat(j.scores, map([c.slot], [c.score]))
    FROM joined j
    JOIN cells c USING (watchlist_id, as_of, geoname)
    WHERE c.step = j.step + 1
)
SELECT watchlist_id, as_of, geoname, geocode, unnest({{score_struct}}), strftime(as_of, '%b') AS mes
FROM joined
WHERE step = steps
