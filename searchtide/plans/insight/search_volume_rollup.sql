SELECT date_trunc('month', ts)::DATE AS month_start,
    CASE grouping(geo, geocode, city)
        WHEN 0 THEN 'city' WHEN 1 THEN 'region' WHEN 3 THEN 'country' ELSE 'world'
    END AS geo_level,
    geo, geocode, city, count(*) AS search_count,
    count(*) FILTER (keyword IN {{tracked_keywords}}) AS tracked_count,
    count(DISTINCT searcher_id) AS searchers
FROM {{distinct_searches}}
WHERE ts IS NOT NULL
GROUP BY month_start, ROLLUP (geo, geocode, city)
