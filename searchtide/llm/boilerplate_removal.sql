WITH numbered AS (SELECT *, row_number() OVER () AS row_no FROM documents),
lines AS (
    SELECT *, trim(line, E' \t\r') AS content
    FROM (
        SELECT row_no, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM numbered WHERE text <> '')
    )
), judged AS (
    SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 10 AS goes
    FROM lines
)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (goes) AS n_removed_lines,
    coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), text[:0]) AS text
FROM numbered
LEFT JOIN judged USING (row_no)
GROUP BY row_no, doc_id, numbered.text
