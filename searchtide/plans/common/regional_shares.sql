-- Each keyword's count and share per watchlist, as_of of the relation runs and region of its geo.
SELECT s.watchlist_id, r.as_of, s.geocode, p.geoname, s.keyword, sum(n)::BIGINT AS search_count,
    sum(n)::DOUBLE / sum(sum(n)) OVER (PARTITION BY s.watchlist_id, r.as_of, s.geocode) AS share
FROM {{searches_in_scope}} s
JOIN runs r ON s.search_day BETWEEN r.as_of - INTERVAL 1 MONTH AND r.as_of
JOIN watchlists w ON w.watchlist_id = s.watchlist_id
JOIN places p ON p.geocode = s.geocode AND p.geo = coalesce(w.geo, p.geo)
GROUP BY s.watchlist_id, r.as_of, s.geocode, p.geoname, s.keyword
