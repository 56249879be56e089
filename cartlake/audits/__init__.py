"""Audits of loads, late-arriving data and drift, based on the append-only bronze layer."""
