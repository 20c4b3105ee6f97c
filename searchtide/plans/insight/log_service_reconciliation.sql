SELECT watchlist_id, slot, count(*) AS points,
    CASE WHEN count(DISTINCT score) > 1 AND count(DISTINCT coalesce(share, 0)) > 1
        THEN corr(score, coalesce(share, 0))
    END AS correlation
FROM (SELECT *, series_ts::DATE AS score_day FROM {{latest_series}})
JOIN {{used_slots}} USING (watchlist_id, keyword)
LEFT JOIN {{daily_shares}} USING (watchlist_id, keyword, score_day)
WHERE as_of = '2023-08-31' AND score BETWEEN 0 AND 100 AND is_partial IS NOT TRUE
GROUP BY ALL
