SELECT * FROM date_history
