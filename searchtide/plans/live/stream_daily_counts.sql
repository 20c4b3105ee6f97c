SELECT search_day, geo, category, keyword, count(*) AS search_count
FROM {{distinct_searches}}
WHERE search_day >= received_at::DATE - INTERVAL 1 MONTH
GROUP BY ALL
