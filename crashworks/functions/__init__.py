"""Column expressions for the labels, text and timestamps in collision records."""
