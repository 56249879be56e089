"""Structured Streaming jobs for ingestion, warehouse updates and data quality monitoring."""
