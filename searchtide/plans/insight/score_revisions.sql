WITH points AS (SELECT * FROM {{latest_series}} WHERE score BETWEEN 0 AND 100),
runs AS (
    SELECT *, lag(as_of) OVER (PARTITION BY watchlist_id, keyword ORDER BY as_of) AS previous_as_of
    FROM (SELECT DISTINCT watchlist_id, keyword, as_of FROM series_extracts)
), changes AS (
    SELECT watchlist_id, keyword, a.as_of, b.as_of AS previous_as_of,
        abs(a.score - b.score) AS change
    FROM points a
    JOIN points b USING (watchlist_id, keyword, series_ts)
)
SELECT watchlist_id, keyword, as_of, previous_as_of, count(change) AS shared_points,
    count(*) FILTER (change > 0) AS changed_points,
    avg(change) AS mean_change, max(change) AS max_change
FROM runs
LEFT JOIN changes USING (watchlist_id, keyword, as_of, previous_as_of)
WHERE previous_as_of IS NOT NULL
GROUP BY ALL
