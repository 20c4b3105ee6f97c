SELECT * FROM {{newest_date_snapshots}}
