WITH days AS (
    SELECT *, max(share) OVER (PARTITION BY watchlist_id) AS peak
    FROM (SELECT *, DATE '2023-07-31' + unnest(range(32))::INT AS score_day FROM {{used_slots}})
    LEFT JOIN {{daily_shares}} USING (watchlist_id, keyword, score_day)
), listed AS (
    SELECT watchlist_id, score_day, sum(search_count) AS listed_count
    FROM (SELECT DISTINCT watchlist_id, score_day, keyword, search_count FROM days)
    GROUP BY ALL
)
SELECT watchlist_id, slot, score_day, {{peak_score}} AS score,
    coalesce(search_count, 0)::DOUBLE / listed_count AS attention
FROM days
JOIN listed USING (watchlist_id, score_day)
