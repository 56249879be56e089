"""Parquet tables and small metadata files on any Hadoop-compatible file system."""
