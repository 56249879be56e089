"""Definitions of the staging views and of the silver and gold tables."""
