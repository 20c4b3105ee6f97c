WITH counts AS (
    SELECT geo, keyword, search_day, count(*) AS search_count
    FROM {{distinct_searches}}
    WHERE ts IS NOT NULL AND geo IS NOT NULL AND keyword IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, coalesce(sum(b.search_count), 0)::BIGINT AS prior_count
FROM counts a
LEFT JOIN counts b ON b.geo = a.geo AND b.keyword = a.keyword
    AND b.search_day BETWEEN a.search_day - 7 AND a.search_day - 1
WHERE a.search_count >= 5
GROUP BY ALL
HAVING 7 * a.search_count >= 3 * prior_count
