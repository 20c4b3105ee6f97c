WITH runs AS (
    SELECT watchlist_id, run_date, task, count(*) AS tries,
        min(try_number) FILTER (status = 'success') AS first_success,
        sum((epoch_us(ended_at) - epoch_us(started_at)) // 1000000)
            FILTER (status = 'failed' AND ended_at > started_at) AS lost
    FROM task_attempts
    GROUP BY ALL
)
SELECT task, date_trunc('week', run_date)::DATE AS week_start,
    count(*) FILTER (first_success <= 1) AS succeeded_at_once,
    count(*) FILTER (first_success > 1) AS saved_by_retry,
    count(*) FILTER (first_success IS NULL) AS never_succeeded,
    sum(tries)::BIGINT AS attempts,
    coalesce(sum(lost), 0)::BIGINT AS lost_seconds
FROM runs
GROUP BY ALL
