SELECT search_day, geo, count(*) AS search_count,
    count(*) FILTER (arrival_day <= search_day) AS on_time,
    count(*) FILTER (search_day < arrival_day AND search_day >= arrival_day - INTERVAL 1 MONTH)
        AS corrected,
    count(*) FILTER (search_day < arrival_day - INTERVAL 1 MONTH) AS missed
FROM (SELECT *, received_at::DATE AS arrival_day FROM {{distinct_searches}})
WHERE ts IS NOT NULL
GROUP BY ALL
