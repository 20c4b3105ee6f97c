-- Every hand-off file with its status.
SELECT *,
    if(kind = 'date', ['date'], ['geoName', 'geoCode', 'Mes'])
        || [keyword FOR keyword IN keywords[:10] IF keyword IS NOT NULL] AS needed,
    CASE
        WHEN keywords IS NULL OR kind NOT IN ('date', 'region') THEN 'unknown'
        WHEN header IS NULL THEN 'malformed'
        WHEN list_distinct([len([1 FOR name IN header IF name = need]) FOR need IN needed]) <> [1]
            THEN 'bad_header'
        ELSE 'ok'
    END AS status
FROM handoff_files
LEFT JOIN watchlists USING (watchlist_id)
LEFT JOIN {{csv_tables}} USING (file_id)
