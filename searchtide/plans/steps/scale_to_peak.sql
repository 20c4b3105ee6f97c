WITH shares AS (
    SELECT search_day, category, count(*) AS search_count,
        count(*) / sum(count(*)) OVER (PARTITION BY search_day) AS share
    FROM {{distinct_searches}}
    WHERE ts IS NOT NULL
    GROUP BY search_day, category
)
SELECT * EXCLUDE (peak), {{peak_score}} AS score
FROM (SELECT *, max(share) OVER (PARTITION BY category) AS peak FROM shares)
