WITH runs AS (SELECT DATE '2023-08-31' AS as_of)
SELECT watchlist_id, as_of, slot, keyword, geocode, geoname, {{peak_score}} AS score
FROM (
    SELECT *, max(share) OVER (PARTITION BY watchlist_id, keyword) AS peak FROM {{regional_shares}}
)
JOIN {{used_slots}} USING (watchlist_id, keyword)
