WITH shares AS (
    SELECT geo, keyword, search_day AS score_day, count(*) AS search_count,
        count(*) / sum(count(*)) OVER (PARTITION BY geo, search_day) AS share
    FROM {{distinct_searches}}
    WHERE ts IS NOT NULL AND geo IS NOT NULL
    GROUP BY geo, keyword, search_day
)
SELECT geo, keyword, score_day, search_count, {{peak_score}} AS score
FROM (SELECT *, max(share) OVER (PARTITION BY geo, keyword) AS peak FROM shares)
WHERE keyword IS NOT NULL
