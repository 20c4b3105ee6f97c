WITH texts AS (
    SELECT keyword, regexp_extract_all(lower(strip_accents(keyword)), '[\p{L}\p{Nd}]+') AS words
    FROM (SELECT keyword FROM searches UNION SELECT keyword FROM {{tracked_keywords}})
), matches AS MATERIALIZED (
    SELECT tracked.keyword, typed.keyword AS text
    FROM (SELECT * FROM texts WHERE keyword IN {{tracked_keywords}} AND len(words) > 0) tracked
    JOIN texts typed ON list_has_all(typed.words, tracked.words)
)
SELECT m.keyword, s.search_day, count(*) AS broad_count,
    count(*) FILTER (s.keyword = m.keyword) AS exact_count
FROM matches m
JOIN {{distinct_searches}} s ON s.keyword = m.text
WHERE s.ts IS NOT NULL
GROUP BY ALL
