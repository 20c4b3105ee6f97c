"""Readers and writers for input tables, CSV files, catalog tables and SQL warehouses."""
