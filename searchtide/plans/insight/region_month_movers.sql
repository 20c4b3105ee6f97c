WITH scores AS (
    SELECT watchlist_id, slot::INT AS slot, geocode, mes, max(score) AS score,
        list_position(
            ['Sep', 'Oct', 'Nov', 'Dec', 'Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug'],
            mes
        ) AS month_no
    FROM (
        SELECT *, unnest({{score_list}}) AS score, unnest(range(1, 11)) AS slot FROM region_history
    )
    GROUP BY ALL
), changes AS (
    SELECT a.*, b.score AS previous_score, a.score::INT - b.score AS score_change
    FROM scores a
    JOIN scores b USING (watchlist_id, slot, geocode)
    WHERE a.month_no = b.month_no + 1 AND a.score <> b.score
)
SELECT watchlist_id, slot, mes,
    row_number() OVER (
        PARTITION BY watchlist_id, slot, mes ORDER BY abs(score_change) DESC, geocode
    )::INT AS rank_no,
    geocode, score, previous_score, score_change
FROM changes
QUALIFY rank_no <= 3
