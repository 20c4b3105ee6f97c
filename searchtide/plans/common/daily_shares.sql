-- Each keyword's count and share per watchlist and day on which it was searched.
SELECT watchlist_id, search_day AS score_day, keyword, sum(n)::BIGINT AS search_count,
    sum(n)::DOUBLE / sum(sum(n)) OVER (PARTITION BY watchlist_id, search_day) AS share
FROM {{searches_in_scope}}
GROUP BY watchlist_id, search_day, keyword
