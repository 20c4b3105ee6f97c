-- Dated searches per watchlist that admits them, day, region and keyword; null if it is unlisted.
SELECT w.watchlist_id, s.search_day, s.geocode,
    if(list_contains(w.keywords, s.keyword), s.keyword, NULL) AS keyword, count(*) AS n
FROM watchlists w
JOIN {{distinct_searches}} s
    ON (w.geo IS NULL OR w.geo = s.geo) AND (w.category IS NULL OR w.category = s.category)
WHERE s.ts IS NOT NULL
GROUP BY ALL
