SELECT watchlist_id, group_no, score_day,
    keywords[slots[1]] AS keyword_a, keywords[slots[2]] AS keyword_b,
    keywords[slots[3]] AS keyword_c,
    scores[slots[1]] AS score_a, scores[slots[2]] AS score_b, scores[slots[3]] AS score_c
FROM (
    SELECT *, {{score_list}} AS scores, unnest([1, 2, 3]) AS group_no,
        unnest([[1, 3, 4], [9, 6, 2], [4, 3, 2]]) AS slots
    FROM {{dated_history}}
    JOIN watchlists USING (watchlist_id)
)
WHERE score_day BETWEEN '2023-05-20' AND '2023-08-20'
    AND keyword_a IS NOT NULL AND keyword_b IS NOT NULL AND keyword_c IS NOT NULL
