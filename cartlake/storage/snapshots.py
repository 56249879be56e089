"""Snapshot metadata that commits a written folder to a table."""

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from cartlake.functions.casts import as_stamp
from cartlake.schemas import INGESTED_AT


def timestamp_expr(df: DataFrame, column: str) -> str:
    """Return SQL that reads `column` as a timestamp. Bronze stores ingestion times as strings."""
    return as_stamp(column) if dict(df.dtypes)[column] == "string" else column


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one table version. It references only the `folder` it added, so it stays small.

    `since` is the version that last rewrote the table. `rows` (row count) and `newest` (maximum
    timestamps) are collected on write, and in an appended table they cover all folders since that
    rewrite. `marks` holds each writer's progress marker, such as a micro-batch ID or an input
    version. `masked` indicates that a delta folder also holds a deletion vector for the rows it
    supersedes.
    """

    version: int = 0
    since: int = 0
    folder: str | None = None
    schema: str | None = None
    rows: int = 0
    newest: dict[str, str] = field(default_factory=dict)
    marks: dict = field(default_factory=dict)
    masked: bool = False

    def newest_time(self, column: str) -> datetime | None:
        return (
            datetime.fromisoformat(self.newest[column])
            if column in self.newest
            else None
        )

    def has_arrivals(self, after: datetime) -> bool:
        return (self.newest_time(INGESTED_AT) or after) > after
