SELECT watchlist_id, slot, score_day, keyword, coalesce(search_count, 0) AS search_count,
    {{peak_score}} AS score, score_day = '2023-08-31' AS is_partial
FROM (
    SELECT *, max(share) OVER (PARTITION BY watchlist_id, slot) AS peak
    FROM (SELECT *, DATE '2023-05-31' + unnest(range(93))::INT AS score_day FROM {{used_slots}})
    LEFT JOIN {{daily_shares}} USING (watchlist_id, keyword, score_day)
)
