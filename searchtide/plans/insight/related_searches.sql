WITH counts AS (
    SELECT switched_from AS keyword, t.keyword AS next_keyword, count(*) AS switches
    FROM {{timelines}} t
    WHERE switched_from IN {{tracked_keywords}}
    GROUP BY ALL
)
SELECT keyword,
    row_number() OVER (PARTITION BY keyword ORDER BY switches DESC, next_keyword)::INT AS rank_no,
    next_keyword, switches,
    floor(100 * switches / max(switches) OVER (PARTITION BY keyword) + 0.5)::SMALLINT AS score
FROM counts
QUALIFY rank_no <= 10
