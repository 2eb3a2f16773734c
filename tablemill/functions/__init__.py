"""Column expressions for parsing numbers, dates, lists, text and URLs."""
