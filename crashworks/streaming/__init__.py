"""Structured Streaming jobs that incrementally update aggregates and tables."""
