-- The hand-off files that are well-formed CSV tables, with their header and data records.
WITH tokens AS (
    SELECT file_id, body || chr(10) AS text,
        regexp_extract_all(text, '(?:"(?:[^"]|"")*"|[^",\r\n]*)(?:,|\r?\n)') AS tokens
    FROM handoff_files
    WHERE NOT ends_with(body, chr(13))
), fields AS (
    SELECT file_id, place, regexp_replace(token, '(?:,|\r?\n)\z', '') AS field,
        sum(ends_with(token, chr(10))::INT) OVER (PARTITION BY file_id ORDER BY place DESC) AS line
    FROM (
        SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM tokens
        WHERE array_to_string(tokens, '') = text
    )
), lines AS (
    SELECT file_id, line,
        list(nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '') ORDER BY place)
            AS record
    FROM fields
    GROUP BY file_id, line
    HAVING list(field) <> ['']
)
SELECT file_id, list(record ORDER BY line DESC)[1] AS header,
    list(record ORDER BY line DESC)[2:] AS records
FROM lines
GROUP BY file_id
HAVING count(DISTINCT len(record)) = 1
