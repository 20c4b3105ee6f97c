SELECT * FROM {{completed_breakdowns}}
