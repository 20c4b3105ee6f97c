WITH items AS (
    SELECT dataset, watchlist_id, as_of, item, histogram(slot) AS row_counts
    FROM (
        SELECT 'date' AS dataset, watchlist_id, as_of, keyword, series_ts::DATE::VARCHAR AS item
        FROM {{latest_series}}
        UNION ALL
        SELECT 'region', watchlist_id, as_of, keyword, geoname FROM {{latest_breakdowns}}
    )
    JOIN {{used_slots}} USING (watchlist_id, keyword)
    WHERE item IS NOT NULL
    GROUP BY ALL
)
SELECT dataset, watchlist_id, as_of, item,
    [slot FOR slot IN slots IF row_counts[slot] IS NULL] AS missing_slots,
    [slot FOR slot IN slots IF row_counts[slot] > 1] AS repeated_slots
FROM items
JOIN {{slot_lists}} USING (watchlist_id)
WHERE len(missing_slots) + len(repeated_slots) > 0
