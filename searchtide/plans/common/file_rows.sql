-- The records, as wide rows, of the usable files whose scores are all whole numbers.
WITH texts AS (
    SELECT *,
        [if(k IS NULL, NULL, record[list_position(header, k)]) FOR k IN keywords[:10]] AS texts
    FROM (
        SELECT file_id, watchlist_id, kind, keywords, header, unnest(records) AS record
        FROM {{checked_files}}
        WHERE status = 'ok'
    )
), numbers AS (
    SELECT *,
        [try_cast(regexp_extract(text, '\A(-?[0-9]+)(\.0)?\z', 1) AS BIGINT) FOR text IN texts]
            AS scores
    FROM texts
)
SELECT kind, watchlist_id, file_id AS load_id,
    record[list_position(header, 'date')] AS score_date,
    record[list_position(header, 'geoName')] AS geoname,
    record[list_position(header, 'geoCode')] AS geocode,
    record[list_position(header, 'Mes')] AS mes,
    unnest({{score_struct}})
FROM numbers
WHERE file_id NOT IN (SELECT file_id FROM numbers WHERE list_count(texts) > list_count(scores))
