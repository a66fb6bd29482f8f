"""Data quality checks for the delivered records."""
