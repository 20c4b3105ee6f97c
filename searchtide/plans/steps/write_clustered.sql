SELECT * FROM region_history
