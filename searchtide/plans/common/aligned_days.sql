-- Each run's series joined on their days.
SELECT watchlist_id, as_of, series_ts::DATE::VARCHAR AS score_date, unnest({{score_struct}})
FROM (
    SELECT watchlist_id, as_of, series_ts, map_from_entries(list((slot, score))) AS scores
    FROM {{latest_series}}
    JOIN {{used_slots}} USING (watchlist_id, keyword)
    GROUP BY ALL
)
JOIN {{slot_lists}} USING (watchlist_id)
WHERE cardinality(scores) = len(slots)
