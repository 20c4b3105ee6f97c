WITH texts AS (
    SELECT doc_id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words, least(len(words), 10) AS width
    FROM benchmark
    WHERE len(words) > 0
), wanted AS (
    SELECT item_id, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items
), offered AS (
    SELECT row_no, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM items)
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (
        SELECT row_no, item_id, unnest(range(start, start + width)) AS word_no
        FROM offered JOIN wanted USING (phrase)
    )
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts
LEFT JOIN hits USING (row_no)
