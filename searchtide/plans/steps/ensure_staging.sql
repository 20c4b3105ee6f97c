SELECT 'date_history' AS table_name, count(*) AS row_count FROM date_history
UNION ALL
SELECT 'date_history_staging', 0
