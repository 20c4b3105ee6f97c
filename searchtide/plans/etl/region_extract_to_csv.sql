SELECT * FROM {{aligned_regions}}
