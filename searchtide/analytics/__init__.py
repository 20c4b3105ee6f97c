"""Exact and approximate reports on the search log, the extracts and the stored history."""
