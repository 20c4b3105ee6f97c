SELECT fetch_id, strftime(series_ts, '%Y-%m-%d') AS score_date, score FROM series_extracts
