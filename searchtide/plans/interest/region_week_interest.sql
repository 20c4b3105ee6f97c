WITH counts AS (
    SELECT keyword, geo, geocode, date_trunc('week', ts)::DATE AS week_start, count(*) AS n
    FROM {{distinct_searches}}
    JOIN places USING (geo, geocode)
    WHERE ts IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY geocode, week_start) AS share,
        sum(n) OVER (PARTITION BY geo, week_start, keyword)
            / sum(n) OVER (PARTITION BY geo, week_start) AS country_share
    FROM counts
)
SELECT keyword, geocode, week_start, n AS search_count, share / country_share AS lift,
    {{peak_score}} AS score
FROM (SELECT *, max(share) OVER (PARTITION BY geo, keyword) AS peak FROM shares)
WHERE keyword IN {{tracked_keywords}}
