SELECT *, strftime(as_of, '%b') AS mes FROM region_extracts
