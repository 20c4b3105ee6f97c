WITH RECURSIVE sweeps AS (
    SELECT 0 AS sweep, keyword, geo, category, series_ts, fetch_id, ln(score) AS y,
        0::DOUBLE AS level, 0::DOUBLE AS shift
    FROM (SELECT DISTINCT * FROM series_extracts)
    JOIN watchlists USING (watchlist_id)
    WHERE score BETWEEN 1 AND 100 AND is_partial IS NOT TRUE
    UNION ALL
    SELECT sweep + 1, keyword, geo, category, series_ts, fetch_id, y, new_level,
        avg(y - new_level) OVER (PARTITION BY keyword, geo, category, fetch_id)
    FROM (
        SELECT *, avg(y - shift) OVER (PARTITION BY keyword, geo, category, series_ts) AS new_level
        FROM sweeps
        WHERE sweep < 10
    )
)
SELECT keyword, geo, category, series_ts, count(*) AS fetch_count,
    100 * exp(max(level) - max(max(level)) OVER (PARTITION BY keyword, geo, category)) AS consensus
FROM sweeps
WHERE sweep = 10
GROUP BY keyword, geo, category, series_ts
