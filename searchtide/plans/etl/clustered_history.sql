SELECT dataset, dist_value, sort_value, count(*) AS row_count,
    sum(list_count(scores))::BIGINT AS score_count,
    coalesce(sum(list_sum(scores)), 0)::BIGINT AS score_sum
FROM (
    SELECT 'date' AS dataset, score_date AS dist_value, score_date AS sort_value,
        {{score_list}} AS scores
    FROM date_history
    UNION ALL
    SELECT 'region', geocode, mes, {{score_list}} FROM region_history
)
GROUP BY ALL
