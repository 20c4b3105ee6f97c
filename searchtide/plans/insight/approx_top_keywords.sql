SELECT geo, keyword, count(*) AS search_estimate,
    sum(count(*)) OVER (PARTITION BY geo)::BIGINT AS geo_total
FROM {{distinct_searches}}
WHERE geo IS NOT NULL AND keyword IS NOT NULL
GROUP BY geo, keyword
QUALIFY 200 * search_estimate >= geo_total
