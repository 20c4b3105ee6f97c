-- One row per watchlist and used slot.
SELECT *
FROM (
    SELECT *, unnest(keywords) AS keyword, generate_subscripts(keywords, 1)::INT AS slot
    FROM watchlists
)
WHERE keyword IS NOT NULL AND slot <= 10
