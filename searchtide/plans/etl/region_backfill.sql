WITH runs AS (SELECT DATE '2023-08-01' + unnest(range(36))::INT AS as_of)
SELECT * EXCLUDE (as_of), as_of FROM {{scored_regions}}
QUALIFY as_of = max(as_of) OVER (PARTITION BY watchlist_id, geocode, mes)
