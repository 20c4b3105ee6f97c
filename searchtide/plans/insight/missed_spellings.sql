-- The built-in edit distance counts bytes, so one edit is spelled out over code points.
WITH spellings AS (
    SELECT keyword AS spelling, lower(keyword) AS b, count(*) AS search_count
    FROM {{distinct_searches}}
    WHERE keyword IS NOT NULL AND keyword NOT IN {{tracked_keywords}}
    GROUP BY ALL
), near AS MATERIALIZED (
    SELECT *
    FROM (SELECT keyword, lower(keyword) AS a FROM {{tracked_keywords}})
    JOIN spellings ON abs(length(a) - length(b)) <= 1
    WHERE length(a) < 4 OR left(a, 2) = left(b, 2) OR right(a, 2) = right(b, 2)
)
SELECT keyword, spelling, if(a = b, 0, 1) AS edits, search_count
FROM near
WHERE list_bool_or([
    left(a, i) = left(b, i) AND (
        substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2))
        OR substr(a, i + 1) = substr(b, i + 2)
    )
    FOR i IN range(length(a) + 1)
])
