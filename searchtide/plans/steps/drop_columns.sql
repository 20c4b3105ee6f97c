SELECT * EXCLUDE (is_partial) FROM series_extracts
