-- Searches by known people, each with the keyword that it switched from, if any.
SELECT keyword,
    CASE WHEN lag(keyword) OVER person <> keyword
        AND ts <= lag(ts) OVER person + INTERVAL 30 MINUTE THEN lag(keyword) OVER person
    END AS switched_from
FROM {{distinct_searches}}
WHERE searcher_id IS NOT NULL AND ts IS NOT NULL AND keyword IS NOT NULL
WINDOW person AS (PARTITION BY searcher_id ORDER BY ts, search_id)
