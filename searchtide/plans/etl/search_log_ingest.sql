SELECT ts::DATE AS search_day,
    CASE WHEN ts IS NULL THEN 'no_time' WHEN geoname IS NULL THEN 'unplaced' ELSE 'ok' END
        AS status,
    count(DISTINCT search_id) AS search_count,
    count(*) - count(DISTINCT search_id) AS copies_dropped
FROM searches
LEFT JOIN places USING (geocode, geo)
GROUP BY ALL
