WITH counts AS (
    SELECT w.watchlist_id, s.keyword,
        (s.ts - to_minutes(if(w.tz_minutes BETWEEN -1440 AND 1440, w.tz_minutes, 0)))::DATE
            AS score_day,
        count(*) AS search_count
    FROM watchlists w
    JOIN {{distinct_searches}} s
        ON (w.geo IS NULL OR w.geo = s.geo) AND (w.category IS NULL OR w.category = s.category)
    GROUP BY ALL
), shares AS (
    SELECT *, search_count / sum(search_count) OVER (PARTITION BY watchlist_id, score_day) AS share
    FROM counts
)
SELECT watchlist_id, slot, score_day, coalesce(search_count, 0) AS search_count,
    {{peak_score}} AS score
FROM (
    SELECT *, max(share) OVER (PARTITION BY watchlist_id, slot) AS peak
    FROM (SELECT *, DATE '2023-07-31' + unnest(range(32))::INT AS score_day FROM {{used_slots}})
    LEFT JOIN shares USING (watchlist_id, keyword, score_day)
)
