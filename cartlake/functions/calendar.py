"""Calendar attributes that are independent of the locale and session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    dayofweek,
    month,
    quarter,
    weekofyear,
    year,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def date_key(date_expr: str) -> str:
    """Return SQL that converts a date to a `yyyymmdd` integer key."""
    return f"year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr})"


def weekday_from_sunday(date_column: str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date_column) - 1


def _seconds_between(start: str, end: str) -> str:
    # Avoid `timestampdiff`: it applies the session's daylight saving rules even to TIMESTAMP_NTZ.
    return f"double(CAST({end} - {start} AS DECIMAL(18, 6)))"


def hours_between(start: str, end: str) -> str:
    """Return SQL for the fractional hours between two TIMESTAMP_NTZ values."""
    return f"{_seconds_between(start, end)} / {SECONDS_PER_HOUR}"


def days_between(start: str, end: str) -> str:
    """Return SQL for the fractional days between two TIMESTAMP_NTZ values."""
    return f"{_seconds_between(start, end)} / {SECONDS_PER_DAY}"


def calendar_attributes(date_column: str) -> dict[str, Column]:
    """Return the date dimension columns. Weeks are ISO weeks, but years are calendar years."""
    return {
        "year_number": year(date_column).cast("bigint"),
        "quarter_number": quarter(date_column).cast("bigint"),
        "month_number": month(date_column).cast("bigint"),
        "week_number": weekofyear(date_column).cast("bigint"),
        "day_of_month": dayofmonth(date_column).cast("bigint"),
        "day_name": date_format(date_column, "EEEE"),
        "month_name": date_format(date_column, "MMMM"),
        "is_weekend": weekday_from_sunday(date_column).isin(0, 6).cast("int"),
    }
