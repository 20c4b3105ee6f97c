WITH days AS (
    SELECT *,
        unnest(generate_series(today - INTERVAL 1 MONTH, today, INTERVAL 1 DAY))::DATE AS score_day
    FROM (SELECT *, (SELECT max(received_at)::DATE FROM searches) AS today FROM {{used_slots}})
)
SELECT watchlist_id, slot, score_day, {{peak_score}} AS score, score_day = today AS is_partial
FROM (
    SELECT *, max(share) OVER (PARTITION BY watchlist_id, slot) AS peak
    FROM days
    LEFT JOIN {{daily_shares}} USING (watchlist_id, keyword, score_day)
)
