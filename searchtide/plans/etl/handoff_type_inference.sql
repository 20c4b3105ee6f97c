WITH columns AS (
    SELECT *, [r[column_no] FOR r IN records IF r[column_no] IS NOT NULL] AS filled
    FROM (
        SELECT *, unnest(header) AS column_name, generate_subscripts(header, 1)::INT AS column_no
        FROM {{csv_tables}}
    )
    WHERE column_name IS NOT NULL
)
SELECT file_id, column_no, column_name,
    CASE
        WHEN len(filled) = 0 THEN 'empty'
        WHEN list_bool_and([regexp_full_match(v, '-?[0-9]+') FOR v IN filled]) THEN 'integer'
        WHEN list_bool_and([regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?') FOR v IN filled])
            THEN 'double'
        WHEN list_has_all(['True', 'False'], filled) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    len(filled) AS value_count, len(records) - len(filled) AS null_count
FROM columns
