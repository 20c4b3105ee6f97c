-- The rows of the relation date_loads that remain once its accepted loads are applied in order.
SELECT watchlist_id, score_date, COLUMNS('^score_\d+$')::SMALLINT, load_id
FROM (
    SELECT * FROM date_loads
    QUALIFY NOT bool_or({{bad_date_row}}) OVER (PARTITION BY watchlist_id, load_id)
)
QUALIFY score_date IS NULL OR load_id = max(load_id) OVER (PARTITION BY watchlist_id, score_date)
