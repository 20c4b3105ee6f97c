WITH owed AS (
    SELECT watchlist_id, run_date, unnest(range(4)) AS place,
        unnest(['extract_region', 'extract_date', 'load_region', 'load_date']) AS task
    FROM (SELECT *, DATE '2023-08-01' + unnest(range(36))::INT AS run_date FROM watchlists)
), open_tasks AS (
    SELECT watchlist_id, run_date, place, task, count(attempt_id) AS attempts,
        count(*) FILTER (status = 'failed') AS failed_tries,
        max(ended_at) FILTER (status = 'failed') AS last_failure
    FROM owed
    LEFT JOIN task_attempts USING (watchlist_id, run_date, task)
    GROUP BY ALL
    HAVING count(*) FILTER (status = 'success') = 0
)
SELECT watchlist_id, run_date, task AS next_task, failed_tries,
    CASE
        WHEN attempts = 0 THEN 'not_started' WHEN failed_tries >= 6 THEN 'exhausted' ELSE 'retry'
    END AS run_state,
    if(run_state = 'retry', last_failure + INTERVAL 3 MINUTE, NULL) AS retry_at
FROM open_tasks
QUALIFY place = min(place) OVER (PARTITION BY watchlist_id, run_date)
