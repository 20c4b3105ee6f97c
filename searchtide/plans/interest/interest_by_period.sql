WITH counts AS (
    SELECT grain, date_trunc(grain, ts)::TIMESTAMP AS period_start, keyword,
        count(*) AS search_count
    FROM (SELECT *, unnest(['hour', 'week', 'month']) AS grain FROM {{distinct_searches}})
    WHERE geo = 'AR' AND category = 396 AND ts IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, search_count / sum(search_count) OVER (PARTITION BY grain, period_start) AS share
    FROM counts
)
SELECT grain, period_start, keyword, search_count, {{peak_score}} AS score
FROM (SELECT *, max(share) OVER (PARTITION BY grain, keyword) AS peak FROM shares)
WHERE keyword IN {{tracked_keywords}}
