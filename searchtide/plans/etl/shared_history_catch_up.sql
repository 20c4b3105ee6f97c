WITH runs AS (SELECT DATE '2023-08-21' + unnest(range(16))::INT AS as_of),
landed AS (
    SELECT * EXCLUDE (batch_id)
    FROM (
        FROM date_batches SEMI JOIN watchlists USING (watchlist_id) SEMI JOIN runs USING (as_of)
        QUALIFY batch_id = max(batch_id) OVER (PARTITION BY watchlist_id, as_of)
    )
    QUALIFY NOT bool_or({{bad_date_row}}) OVER (PARTITION BY watchlist_id, as_of)
), date_loads AS (
    SELECT *, {'as_of': as_of, 'source': 'landed'} AS load_id FROM landed
    UNION ALL BY NAME
    SELECT *, {'as_of': as_of, 'source': 'log'} AS load_id
    FROM {{scored_days}} ANTI JOIN landed USING (watchlist_id, as_of)
)
SELECT * EXCLUDE (load_id), load_id.as_of, coalesce(load_id.source, 'stored') AS source
FROM {{loaded_date_history}}
