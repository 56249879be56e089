"""Declarative data quality checks, table contracts, profiling and the quality gate simulation."""
