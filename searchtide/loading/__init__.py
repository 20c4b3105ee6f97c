"""Jobs that modify stored tables, and audits of those changes."""
