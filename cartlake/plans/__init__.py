"""Batch jobs: landing, ingestion, warehouse builds, replay and the end-to-end pipeline."""
