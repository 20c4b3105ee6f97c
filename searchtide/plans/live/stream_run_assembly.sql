SELECT watchlist_id, as_of, len(slots)::INT AS slots_used,
    count(DISTINCT slot)::INT AS slots_arrived,
    slots_arrived = slots_used AS is_complete,
    count(DISTINCT series_ts) FILTER (present = len(slots)) AS aligned_points,
    max(fetch_id) AS last_fetch_id
FROM (
    SELECT *, count(*) OVER (PARTITION BY watchlist_id, as_of, series_ts) AS present
    FROM {{latest_series}}
    JOIN {{used_slots}} USING (watchlist_id, keyword)
    JOIN {{slot_lists}} USING (watchlist_id)
)
GROUP BY watchlist_id, as_of, slots
