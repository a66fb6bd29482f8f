"""Idempotent batch jobs that write tables or reports."""
