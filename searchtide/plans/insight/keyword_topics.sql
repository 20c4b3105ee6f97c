WITH RECURSIVE used AS (SELECT * FROM {{timelines}} WHERE keyword IN {{tracked_keywords}}),
volumes AS (SELECT keyword, count(*) AS n FROM used GROUP BY ALL),
links AS (
    SELECT a, b
    FROM (
        SELECT switched_from AS a, keyword AS b FROM used
        UNION ALL
        SELECT keyword, switched_from FROM used
    )
    JOIN volumes va ON va.keyword = a
    JOIN volumes vb ON vb.keyword = b
    GROUP BY a, b, va.n, vb.n
    HAVING count(*) >= 2 AND 100 * count(*) >= va.n + vb.n
), reach AS (
    SELECT keyword, keyword AS other FROM {{tracked_keywords}}
    UNION
    SELECT keyword, b FROM reach JOIN links ON a = other
)
SELECT keyword, min(other) AS topic, count(*) AS topic_size FROM reach GROUP BY ALL
