WITH led AS (
    SELECT watchlist_id, score_day, first(keyword ORDER BY search_count DESC, slot) AS leader
    FROM {{daily_shares}}
    JOIN {{used_slots}} USING (watchlist_id, keyword)
    GROUP BY ALL
), numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY watchlist_id ORDER BY score_day)
            - row_number() OVER (PARTITION BY watchlist_id, leader ORDER BY score_day) AS spell
    FROM led
)
SELECT watchlist_id, min(score_day) AS first_day, max(score_day) AS last_day, leader,
    count(*) AS led_days,
    lag(leader) OVER (PARTITION BY watchlist_id ORDER BY min(score_day)) AS previous_leader
FROM numbered
GROUP BY watchlist_id, leader, spell
