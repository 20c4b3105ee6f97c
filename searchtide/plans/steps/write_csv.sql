SELECT * FROM region_batches
