WITH offered AS (
    SELECT 'date' AS process, batch_id, watchlist_id, score_date AS period, '' AS code,
        {{score_list}} AS scores, if(length(score_date) > 10, 'score_date', NULL) AS too_long
    FROM date_batches
    UNION ALL
    SELECT 'region', batch_id, watchlist_id, mes, geocode, {{score_list}},
        CASE
            WHEN length(geoname) > 50 THEN 'geoname'
            WHEN length(geocode) > 4 THEN 'geocode'
            WHEN length(mes) > 20 THEN 'mes'
        END
    FROM region_batches
), batches AS (
    SELECT process, batch_id, watchlist_id, count(*) AS batch_rows,
        min(coalesce(
            too_long || ': too_long',
            'score_' || list_position([s NOT BETWEEN -32768 AND 32767 FOR s IN scores], true)
                || ': overflow'
        )) AS error_text
    FROM offered
    GROUP BY ALL
), accepted AS (
    SELECT process, watchlist_id, period, code, batch_id
    FROM offered
    JOIN batches USING (process, batch_id, watchlist_id)
    WHERE error_text IS NULL
), lifetimes AS (
    -- Every row that is ever stored, with the batches that add it and that remove it.
    SELECT *,
        (
            SELECT min(a.batch_id) FROM accepted a
            WHERE a.process = r.process AND a.watchlist_id = r.watchlist_id AND a.period = r.period
                AND a.code = r.code AND (r.added IS NULL OR a.batch_id > r.added)
        ) AS removed
    FROM (
        SELECT process, watchlist_id, period, code, batch_id AS added FROM accepted
        UNION ALL
        SELECT 'date', watchlist_id, score_date, '', NULL FROM date_history
        UNION ALL
        SELECT 'region', watchlist_id, mes, geocode, NULL FROM region_history
    ) r
), unmatched AS (
    SELECT process, batch_id, watchlist_id, count(*) AS new_rows
    FROM accepted
    ANTI JOIN (SELECT *, removed AS batch_id FROM lifetimes)
        USING (process, watchlist_id, period, code, batch_id)
    GROUP BY ALL
)
SELECT process, batch_id, watchlist_id, if(error_text IS NULL, 'success', 'failed') AS status,
    batch_rows,
    count(*) FILTER (removed = batch_id) AS replaced_rows,
    count(l.process) FILTER (
        coalesce(added < batch_id, true) AND coalesce(removed > batch_id, true)
    ) AS kept_rows,
    coalesce(new_rows, 0) AS new_rows, error_text
FROM batches
LEFT JOIN unmatched USING (process, batch_id, watchlist_id)
LEFT JOIN lifetimes l USING (process, watchlist_id)
GROUP BY ALL
