SELECT watchlist_id, max(score_day) AS as_of,
    concat((as_of - INTERVAL 1 MONTH)::DATE, ' ', as_of) AS timeframe_label,
    count(*) AS missing_days
FROM {{missing_days}}
SEMI JOIN watchlists USING (watchlist_id)
GROUP BY watchlist_id, last_day(score_day)
