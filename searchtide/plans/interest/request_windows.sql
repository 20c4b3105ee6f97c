SELECT watchlist_id, as_of, {{window_start}} AS date_start,
    (as_of - INTERVAL 1 MONTH)::DATE AS region_start,
    concat(region_start, ' ', as_of) AS timeframe_label, strftime(as_of, '%b') AS mes
FROM (
    SELECT *,
        unnest(generate_series(DATE '2023-04-01', DATE '2023-09-05', INTERVAL 1 DAY))::DATE AS as_of
    FROM watchlists
)
