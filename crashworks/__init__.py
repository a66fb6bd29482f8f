"""Batch and streaming analytics over road-collision records, built on the Spark DataFrame API."""

__version__ = "0.1.0"
