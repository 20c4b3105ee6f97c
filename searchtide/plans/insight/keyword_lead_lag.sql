SELECT a.watchlist_id, a.slot AS slot_a, b.slot AS slot_b, lag_days, count(*) AS points,
    CASE WHEN min(a.score) < max(a.score) AND min(b.score) < max(b.score)
        THEN corr(a.score, b.score)
    END AS correlation
FROM (SELECT *, unnest(range(-3, 4))::INT AS lag_days FROM {{series_values}}) a
JOIN {{series_values}} b
    ON b.watchlist_id = a.watchlist_id AND b.score_day = a.score_day + lag_days AND a.slot < b.slot
GROUP BY ALL
HAVING points >= 14
