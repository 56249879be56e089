"""Data quality check types. Checks are declarative; `cartlake.quality.runner` evaluates them.

Each check defines its metrics as SQL aggregates over a scan, and checks with the same scan
share one pass over the data. All checks follow SQL three-valued logic: a null is never a
failure unless the check explicitly tests for nulls.
"""

from abc import ABC, abstractmethod
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartlake.functions.calendar import days_between
from cartlake.functions.literals import text_literal, time_literal
from cartlake.models.warehouse import TableReader, read_referenced_columns
from cartlake.operators.packing import pack_strings, get_string_columns, unpack_strings
from cartlake.operators.sieve import Sieve
from cartlake.operators.stacking import union_with_label
from cartlake.storage.run_log import utc_now


class CheckDefinitionError(ValueError):
    """Raised when a check definition is invalid."""


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a column-level check, or a table-level check if `column` is empty.

    A `tag` lets a run skip checks that do not apply to its data instead of relaxing them.
    """

    table: str
    column: str = ""
    tag: str | None = field(default=None, kw_only=True)

    name = "check"

    @property
    def label(self) -> str:
        return f"{self.name}({'.'.join(filter(None, (self.table, self.column)))})"

    @property
    def identity(self) -> list[str]:
        """SQL expressions for the three columns that identify the check in a result."""
        identifiers = {
            "table_name": self.table,
            "column_name": self.column,
            "check_name": self.name,
        }
        return [
            f"{text_literal(value)} AS {column}"
            for column, value in identifiers.items()
        ]

    @property
    def reads(self) -> set[str]:
        """The tables that must be built before the check can run."""
        return {self.table}

    @property
    def scan_id(self) -> Hashable:
        """Grouping key for checks that can share one `scan`."""
        return self.table

    def scan(self, tables: TableReader, checks: Sequence["Check"]) -> DataFrame:
        """Return the input rows for the metrics of all `checks` that share this scan."""
        return read_referenced_columns(
            tables, self.table, (sql for c in checks for sql in c.findings().values())
        )

    @abstractmethod
    def findings(self) -> dict[str, str]:
        """Return SQL aggregate expressions keyed by metric name, with `passed` last."""


@dataclass(frozen=True)
class RowCheck(Check):
    """Base class for checks that validate each row independently."""

    @property
    @abstractmethod
    def offends(self) -> str:
        """SQL predicate that is true for a failing row."""

    def findings(self) -> dict[str, str]:
        failure_count = f"count_if({self.offends})"
        return {"failing_rows": failure_count, "passed": f"{failure_count} = 0"}


@dataclass(frozen=True)
class NotNull(RowCheck):
    name = "not_null"

    @property
    def offends(self) -> str:
        return f"{self.column} IS NULL"

    def findings(self) -> dict[str, str]:
        null_count = f"count_if({self.offends})"
        return {
            "row_count": "count(1)",
            "null_rows": null_count,
            "passed": f"{null_count} = 0",
        }


@dataclass(frozen=True, kw_only=True)
class AcceptedValues(RowCheck):
    values: tuple[str, ...]

    name = "accepted_values"

    @property
    def offends(self) -> str:
        return f"{self.column} NOT IN ({', '.join(map(text_literal, self.values))})"


@dataclass(frozen=True, kw_only=True)
class InRange(RowCheck):
    """Check inclusive bounds on the rows matching `where`. Either bound may be omitted."""

    low: float | None = None
    high: float | None = None
    where: str = "true"

    name = "range"

    def _beyond(self, operator: str, bound: float | None) -> str:
        return (
            "false"
            if bound is None
            else f"({self.where}) AND {self.column} {operator} {bound}"
        )

    @property
    def offends(self) -> str:
        return f"{self._beyond('<', self.low)} OR {self._beyond('>', self.high)}"

    def findings(self) -> dict[str, str]:
        return {
            "checked_rows": f"count_if(({self.where}) AND {self.column} IS NOT NULL)",
            "below_rows": f"count_if({self._beyond('<', self.low)})",
            "above_rows": f"count_if({self._beyond('>', self.high)})",
            "passed": f"count_if({self.offends}) = 0",
        }


@dataclass(frozen=True, kw_only=True)
class Rule(RowCheck):
    """Check a SQL condition on each row matching `where`. A false result fails; null passes."""

    name: str = "rule"
    condition: str
    where: str = "true"

    @property
    def offends(self) -> str:
        return f"({self.where}) AND NOT ({self.condition})"


@dataclass(frozen=True, kw_only=True)
class GroupRule(Check):
    """Check an aggregate condition on each group of the rows matching `where`."""

    name: str = "rule"
    condition: str
    group_by: tuple[str, ...]
    where: str = "true"

    @property
    def scan_id(self) -> Hashable:
        return self

    def scan(self, tables: TableReader, checks: Sequence[Check]) -> DataFrame:
        return self.failing_groups(tables)

    def findings(self) -> dict[str, str]:
        return {"failing_rows": "count(1)", "passed": "count(1) = 0"}

    def failing_groups(self, tables: TableReader) -> DataFrame:
        df = read_referenced_columns(
            tables, self.table, [self.where, self.condition, *self.group_by]
        )
        grouped = df.filter(self.where).groupBy(*self.group_by)
        return (
            grouped.agg(expr(f"({self.condition}) AS holds"))
            .filter("NOT holds")
            .drop("holds")
        )


@dataclass(frozen=True, kw_only=True)
class MeanBetween(Check):
    low: float
    high: float

    name = "mean"

    def findings(self) -> dict[str, str]:
        mean = f"avg({self.column})"
        return {
            "measured": mean,
            "passed": f"coalesce({mean} >= {self.low} AND {mean} <= {self.high}, true)",
        }


@dataclass(frozen=True, kw_only=True)
class DistinctCountAbove(Check):
    count: int

    name = "distinct_count"

    def findings(self) -> dict[str, str]:
        distinct_count = f"count(DISTINCT {self.column})"
        return {
            "measured": f"double({distinct_count})",
            "passed": f"{distinct_count} > {self.count}",
        }


def _as_of_expr(as_of: datetime | None) -> str:
    """Return a SQL timestamp literal for `as_of` (UTC), defaulting to the current time."""
    return time_literal(as_of or utc_now())


@dataclass(frozen=True, kw_only=True)
class Recent(Check):
    """Check that at least one timestamp is within `days` before `as_of`, ignoring later ones."""

    as_of: datetime | None = None
    days: int

    name = "recent"

    def findings(self) -> dict[str, str]:
        window_end = _as_of_expr(self.as_of)
        window_start = f"{window_end} - INTERVAL {self.days} DAYS"
        recent_count = f"count_if({self.column} >= {window_start} AND {self.column} <= {window_end})"
        return {
            "as_of": window_end,
            "newest_arrival": f"max(if({self.column} <= {window_end}, {self.column}, NULL))",
            "recent_rows": recent_count,
            "passed": f"{recent_count} > 0",
        }


@dataclass(frozen=True, kw_only=True)
class Fresh(Check):
    """Check that the latest timestamp is less than `days` old at `as_of`. An empty table fails."""

    as_of: datetime | None = None
    days: float

    name = "freshness"

    def findings(self) -> dict[str, str]:
        age_days = days_between(f"max({self.column})", _as_of_expr(self.as_of))
        return {
            "measured": age_days,
            "passed": f"coalesce({age_days} < {self.days}, false)",
        }


@dataclass(frozen=True, kw_only=True)
class RowCountBetween(Check):
    low: float
    high: float

    name = "row_count"

    def findings(self) -> dict[str, str]:
        return {
            "measured": "double(count(1))",
            "passed": f"count(1) >= {self.low} AND count(1) <= {self.high}",
        }


@dataclass(frozen=True, kw_only=True)
class SameRowCount(Check):
    """Check that the table's row count equals that of `other` filtered by `other_where`."""

    other: str
    other_where: str = "true"

    name = "row_count"

    @property
    def reads(self) -> set[str]:
        return {self.table, self.other}

    @property
    def scan_id(self) -> Hashable:
        return self

    def scan(self, tables: TableReader, checks: Sequence[Check]) -> DataFrame:
        table_df = tables.read(self.table).selectExpr("true AS own")
        return table_df.union(
            tables.read(self.other).filter(self.other_where).selectExpr("false")
        )

    def findings(self) -> dict[str, str]:
        row_count = "count_if(own)"
        other_count = "count_if(NOT own)"
        return {
            "row_count": row_count,
            "other_rows": other_count,
            "passed": f"{row_count} = {other_count}",
        }


def _count_column_name(table: str, column: str) -> str:
    return f"{table}__{column}"


def _count_key_occurrences(
    values_df: DataFrame, key_columns: Sequence[tuple[str, str]]
) -> DataFrame:
    counts = (
        expr(f"count_if(holder = {i}) AS {_count_column_name(*key)}")
        for i, key in enumerate(key_columns)
    )
    string_columns = get_string_columns(values_df, ["value"])
    return unpack_strings(
        pack_strings(values_df, string_columns).groupBy("value").agg(*counts),
        string_columns,
    )


@dataclass(frozen=True)
class KeyCheck(Check):
    """Base class for checks on per-value row counts of a key and its foreign key columns.

    Uniqueness and referential integrity checks on a key share one pre-aggregated shuffle.
    No tables are joined, so a heavily skewed key in a child table adds no extra cost. For a
    string key with no references, only candidate duplicates are shuffled.
    """

    @property
    def key(self) -> tuple[str, str]:
        """The table and column that define the key."""
        return self.table, self.column

    @property
    def reads(self) -> set[str]:
        return {self.table, self.key[0]}

    @property
    def scan_id(self) -> Hashable:
        return self.key

    def scan(self, tables: TableReader, checks: Sequence[Check]) -> DataFrame:
        key_columns = sorted(
            {self.key, *((check.table, check.column) for check in checks)}
        )
        key_dfs = {
            i: tables.read(*key).toDF("value") for i, key in enumerate(key_columns)
        }
        values_df = union_with_label("holder", key_dfs).filter("value IS NOT NULL")
        if len(key_columns) > 1 or not get_string_columns(values_df, ["value"]):
            return _count_key_occurrences(values_df, key_columns)
        duplicate_filter = Sieve.of_repeats(values_df, "value")
        unique_df = duplicate_filter.ruled_out(values_df).selectExpr(
            "value", f"1L AS {_count_column_name(*self.key)}"
        )
        return unique_df.unionByName(
            _count_key_occurrences(duplicate_filter.passing(values_df), key_columns)
        )


@dataclass(frozen=True)
class Unique(KeyCheck):
    name = "unique"

    def findings(self) -> dict[str, str]:
        count_column = _count_column_name(self.table, self.column)
        return {
            "key_count": f"count_if({count_column} > 0)",
            "repeated_keys": f"count_if({count_column} > 1)",
            "repeated_rows": f"coalesce(sum(if({count_column} > 1, {count_column}, 0)), 0)",
            "passed": f"count_if({count_column} > 1) = 0",
        }


@dataclass(frozen=True, kw_only=True)
class References(KeyCheck):
    """Check that every value exists in `parent_column` of `parent` (by default, `column`)."""

    parent: str
    parent_column: str | None = None

    name = "relationships"

    @property
    def key(self) -> tuple[str, str]:
        return self.parent, self.parent_column or self.column

    def findings(self) -> dict[str, str]:
        count_column = _count_column_name(self.table, self.column)
        is_orphan = f"{count_column} > 0 AND {_count_column_name(*self.key)} = 0"
        return {
            "parent_table": text_literal(self.parent),
            "checked_rows": f"coalesce(sum({count_column}), 0)",
            "orphan_rows": f"coalesce(sum(if({is_orphan}, {count_column}, 0)), 0)",
            "orphan_keys": f"count_if({is_orphan})",
            "passed": f"count_if({is_orphan}) = 0",
        }
