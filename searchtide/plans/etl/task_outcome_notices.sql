SELECT watchlist_id, run_date, task, status AS outcome, try_number AS tries, ended_at,
    if(status = 'failed', error_text, NULL) AS error_text,
    concat(
        'Task ', task, ' of watchlist ', watchlist_id, ' for ', run_date,
        if(status = 'failed', ' failed', ' succeeded'), ' on try ', try_number,
        if(status = 'failed', ': ' || error_text, NULL)
    ) AS message
FROM (
    SELECT * FROM task_attempts
    QUALIFY row_number() OVER (
        PARTITION BY watchlist_id, run_date, task ORDER BY try_number DESC, attempt_id DESC
    ) = 1
)
WHERE status = 'success' OR (status = 'failed' AND try_number >= 6)
