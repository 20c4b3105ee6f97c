"""Jobs that extract, load, audit and maintain the history tables."""
