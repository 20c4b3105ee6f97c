WITH named AS (
    SELECT watchlist_id, min(slot) AS slot,
        if(regexp_matches(keyword, '[",\r\n]'), '"' || replace(keyword, '"', '""') || '"', keyword)
            AS heading
    FROM {{used_slots}}
    GROUP BY watchlist_id, keyword
), headers AS (
    SELECT watchlist_id, string_agg(',' || heading, '' ORDER BY slot) AS headings
    FROM named
    GROUP BY ALL
), days AS (
    SELECT DISTINCT watchlist_id, as_of, score_day
    FROM {{dated_history}}
    JOIN (SELECT *, DATE '2023-08-20' AS as_of FROM watchlists) USING (watchlist_id)
    WHERE score_day BETWEEN {{window_start}} AND as_of
), lines AS (
    SELECT watchlist_id, as_of, score_day,
        row_number() OVER (PARTITION BY watchlist_id ORDER BY score_day) - 1 AS line_no,
        string_agg(concat(',', score), '' ORDER BY slot) FILTER (slot IS NOT NULL) AS scores
    FROM days
    LEFT JOIN named USING (watchlist_id)
    LEFT JOIN {{series_values}} USING (watchlist_id, slot, score_day)
    GROUP BY watchlist_id, as_of, score_day
)
SELECT watchlist_id, as_of, 'date' AS kind,
    concat(
        ',date', headings, chr(10),
        string_agg(concat(line_no, ',', score_day, scores, chr(10)), '' ORDER BY line_no)
    ) AS body
FROM lines
LEFT JOIN headers USING (watchlist_id)
GROUP BY watchlist_id, as_of, headings
