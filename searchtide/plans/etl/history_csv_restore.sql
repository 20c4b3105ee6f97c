WITH by_date AS (FROM date_history), by_region AS (FROM region_history),
records AS (
    SELECT *, {{score_list}} AS stored,
        if(dataset = 'date', ['', 'date'], ['', 'geoName', 'geoCode', 'Mes']) AS fixed_names
    FROM {{stacked_histories}} JOIN watchlists USING (watchlist_id)
), accepted AS (
    SELECT *, [stored[list_position(keywords, name)] FOR name IN keywords[:10]] AS by_name,
        [if(keywords[slot] IS NULL, NULL, by_name[slot]) FOR slot IN range(1, 11)] AS scores
    FROM records
    WHERE NOT list_has_any(keywords[:10], fixed_names)
    QUALIFY NOT bool_or(coalesce(
        length(period_label) > if(dataset = 'date', 10, 20) OR length(geoname) > 50
            OR length(geocode) > 4,
        false
    )) OVER (PARTITION BY dataset, watchlist_id)
)
SELECT dataset, watchlist_id, nullif(period_label, '') AS period_label,
    nullif(geoname, '') AS geoname, nullif(geocode, '') AS geocode, unnest({{score_struct}})
FROM accepted
