"""Jobs that read an input table as a stream."""
