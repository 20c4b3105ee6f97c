-- Each latest breakdown on the full list of its country's regions.
SELECT watchlist_id, as_of, keyword, p.geocode, geoname,
    coalesce(max(score), 0) AS score, max(score) IS NULL AS was_filled
FROM (SELECT DISTINCT watchlist_id, as_of, keyword FROM region_extracts)
JOIN watchlists w USING (watchlist_id)
JOIN places p ON w.geo IS NULL OR w.geo = p.geo
LEFT JOIN {{latest_breakdowns}} USING (watchlist_id, as_of, keyword, geoname)
GROUP BY ALL
