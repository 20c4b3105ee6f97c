"""Column expressions for dates, scores, keyword text and CSV text."""
