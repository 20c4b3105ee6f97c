WITH batches AS (
    SELECT 'date' AS dataset, batch_id, watchlist_id, {{score_list}} AS scores,
        ['score_date'] AS names, [score_date] AS texts, [10] AS widths
    FROM date_batches
    UNION ALL
    SELECT 'region', batch_id, watchlist_id, {{score_list}},
        ['geoname', 'geocode', 'mes'], [geoname, geocode, mes], [50, 4, 20]
    FROM region_batches
), checks AS (
    SELECT dataset, batch_id, watchlist_id, name AS column_name,
        CASE
            WHEN length(text) > width THEN 'too_long'
            WHEN text IS NULL AND name <> 'geoname' THEN 'null_key'
        END AS rule_name
    FROM (
        SELECT *, unnest(names) AS name, unnest(texts) AS text, unnest(widths) AS width FROM batches
    )
    UNION ALL
    SELECT dataset, batch_id, watchlist_id, 'score_' || slot,
        CASE
            WHEN score NOT BETWEEN -32768 AND 32767 THEN 'overflow'
            WHEN score NOT BETWEEN 0 AND 100 THEN 'off_scale'
        END
    FROM (SELECT *, unnest(scores) AS score, unnest(range(1, 11)) AS slot FROM batches)
)
SELECT *, count(*) AS bad_rows FROM checks WHERE rule_name IS NOT NULL GROUP BY ALL
