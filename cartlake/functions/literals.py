"""Format Python values as SQL literals."""

from datetime import datetime


def time_literal(timestamp: datetime) -> str:
    """Return a TIMESTAMP_NTZ literal. `lit` would interpret the value in the system time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def text_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
