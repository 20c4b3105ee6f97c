SELECT batch_id, watchlist_id, as_of, score_date, try_cast(COLUMNS('^score_\d+$') AS SMALLINT),
    if(
        length(score_date) > 10,
        'score_date: too_long',
        'score_' || list_position([s NOT BETWEEN -32768 AND 32767 FOR s IN {{score_list}}], true)
            || ': overflow'
    ) AS problem
FROM date_batches
