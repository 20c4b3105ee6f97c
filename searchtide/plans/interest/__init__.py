"""Jobs that score keywords from the raw search log."""
