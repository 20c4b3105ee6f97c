WITH RECURSIVE points AS (
    SELECT *, dense_rank() OVER (PARTITION BY watchlist_id, keyword ORDER BY as_of) AS run_no
    FROM {{latest_series}}
    WHERE score BETWEEN 0 AND 100 AND is_partial IS NOT TRUE
), ratios AS (
    SELECT watchlist_id, keyword, a.run_no, sum(a.score) / sum(b.score) AS ratio
    FROM points a
    JOIN points b USING (watchlist_id, keyword, series_ts)
    WHERE b.run_no = a.run_no + 1
    GROUP BY ALL
    HAVING sum(a.score) > 0 AND sum(b.score) > 0
), factors AS (
    SELECT watchlist_id, keyword, 1::BIGINT AS run_no, max(run_no) AS runs, 1::DOUBLE AS factor
    FROM points
    GROUP BY watchlist_id, keyword
    UNION ALL
    SELECT watchlist_id, keyword, run_no + 1, runs, factor * coalesce(ratio, 1)
    FROM factors
    LEFT JOIN ratios USING (watchlist_id, keyword, run_no)
    WHERE run_no < runs
), levels AS (
    SELECT watchlist_id, keyword, series_ts, max(as_of) AS as_of,
        arg_max(score * factor, run_no) AS level
    FROM points
    JOIN factors USING (watchlist_id, keyword, run_no)
    GROUP BY watchlist_id, keyword, series_ts
)
SELECT * EXCLUDE (level),
    if(level = 0, 0, 100 * level / max(level) OVER (PARTITION BY watchlist_id, keyword)) AS stitched
FROM levels
