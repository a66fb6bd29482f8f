"""Readers for stored tables, CSV extracts and numbered text lines."""
