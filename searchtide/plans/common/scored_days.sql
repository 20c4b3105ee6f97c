-- The wide by-date batch of every watchlist for each as_of of the relation runs.
WITH days AS (
    SELECT watchlist_id, as_of,
        unnest(generate_series({{window_start}}, as_of, INTERVAL 1 DAY))::DATE AS score_day
    FROM (SELECT *, unnest((SELECT list(as_of) FROM runs)) AS as_of FROM watchlists)
), shares AS (
    SELECT watchlist_id, as_of, score_day, coalesce(slot, 0) AS slot, share,
        max(share) OVER (PARTITION BY watchlist_id, as_of, slot) AS peak
    FROM days
    LEFT JOIN {{used_slots}} USING (watchlist_id)
    LEFT JOIN {{daily_shares}} USING (watchlist_id, score_day, keyword)
), wide AS (
    SELECT watchlist_id, score_day::VARCHAR AS score_date, as_of,
        map_from_entries(list((slot, {{peak_score}}))) AS scores
    FROM shares
    GROUP BY ALL
)
SELECT watchlist_id, score_date, as_of, unnest({{score_struct}}) FROM wide
