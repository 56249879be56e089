"""Readers and writers for the CSV dump, the landing zone and bronze."""
