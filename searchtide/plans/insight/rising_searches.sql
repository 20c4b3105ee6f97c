WITH counts AS (
    SELECT geo, keyword,
        count(*) FILTER (strftime(ts, '%Y-%m') = '2023-08') AS recent_count,
        count(*) FILTER (strftime(ts, '%Y-%m') = '2023-07') AS earlier_count,
        (recent_count + 1) / (earlier_count + 1) AS growth
    FROM {{distinct_searches}}
    WHERE geo IS NOT NULL AND keyword IS NOT NULL
    GROUP BY geo, keyword
)
SELECT geo,
    row_number() OVER (PARTITION BY geo ORDER BY growth DESC, recent_count DESC, keyword)::INT
        AS rank_no,
    keyword, recent_count, earlier_count, growth
FROM counts
WHERE recent_count > earlier_count
QUALIFY rank_no <= 25
