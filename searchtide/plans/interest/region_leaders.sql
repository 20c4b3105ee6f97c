WITH runs AS (SELECT DATE '2023-08-31' AS as_of),
standings AS (
    SELECT watchlist_id, geocode, list(keyword ORDER BY search_count DESC, slot) AS names,
        list(search_count ORDER BY search_count DESC) AS counts
    FROM {{regional_shares}}
    JOIN (SELECT watchlist_id, keyword, min(slot) AS slot FROM {{used_slots}} GROUP BY ALL)
        USING (watchlist_id, keyword)
    GROUP BY ALL
)
SELECT watchlist_id, geocode, names[1] AS leader, counts[1] AS leader_count,
    names[2] AS runner_up, coalesce(counts[2], 0) AS runner_up_count,
    list_sum(counts)::BIGINT AS listed_count
FROM standings
