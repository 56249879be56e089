"""Parquet tables with atomic commits.

Every write goes to a new folder and is then committed by a small snapshot that references it, so
readers and restarted jobs never see a partial write.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, replace
from datetime import datetime
from itertools import takewhile
from threading import Lock

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from cartlake.functions.literals import time_literal
from cartlake.operators.stacking import union_all
from cartlake.schemas import INGESTED_AT, UPDATED_AT
from cartlake.storage.files import PARQUET_CODEC, Folder, OwnFolder
from cartlake.storage.journal import Journal
from cartlake.storage.snapshots import Snapshot, timestamp_expr


class MissingTableError(LookupError):
    """The table has never been written, or has been cleared."""


class Table:
    """A table in one folder, appended to or overwritten by one job at a time."""

    def __init__(self, folder: Folder, sorted_by: str | None = None):
        """Each file is sorted by `sorted_by` to enable data skipping on that column."""
        self.folder = folder
        self._sorted_by = sorted_by
        self._journal = Journal(folder / "_snapshots")
        self._written: list[OwnFolder] = []
        self._appending = Lock()

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot for `version`, defaulting to the current one."""
        target_version = self._journal.version() if version is None else version
        return Snapshot(**self._journal.read(target_version) or {})

    def parts(self, snapshot: Snapshot) -> Iterator[Snapshot]:
        """Return the snapshots of the folders that make up a version, newest first."""
        versions = range(snapshot.version, snapshot.since - 1, -1)
        return map(self.snapshot, versions if snapshot.folder else ())

    def exists(self) -> bool:
        return self.snapshot().folder is not None

    def watermark(self) -> datetime | None:
        """Return the latest ingestion time in the table, or None if it is empty."""
        return self.snapshot().newest_time(INGESTED_AT)

    def count(self) -> int:
        """Count the rows in the data files, ignoring the count recorded at write time."""
        return self.read().count() if self.exists() else 0

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._rows(self._stored_parts())

    def arrivals(self, after: datetime | None) -> DataFrame | None:
        """Return the rows ingested later than `after`, scanning only folders that contain any.

        Returns None if there are no such folders.
        """
        if after is None:
            return self.read() if self.exists() else None
        if not (recent_parts := self._recent_parts(after)):
            return None
        df = self._rows(recent_parts)
        return df.filter(f"{timestamp_expr(df, INGESTED_AT)} > {time_literal(after)}")

    def stored_columns(self) -> dict[str, str]:
        """Return the column names and types inferred from the Parquet files."""

        def with_file_schema(part: Snapshot) -> Snapshot:
            df = self.folder.spark.read.parquet((self.folder / part.folder).path)
            return replace(part, schema=df.schema.toDDL())

        return dict(
            self._rows(list(map(with_file_schema, self._stored_parts()))).dtypes
        )

    def overwrite(self, rows: DataFrame, marks: Mapping | None = None) -> int:
        """Replace the table's contents and progress markers."""
        written, _ = self._write(rows, self.snapshot().version + 1)
        self._publish(replace(written, marks=dict(marks or {})))
        return written.rows

    def append(self, rows: DataFrame, marks: Mapping | None = None) -> int:
        """Append rows and commit `marks` with them, so a retry can tell what is already loaded."""
        initial, marks = self.snapshot(), dict(marks or {})
        written, _ = self._write(rows, initial.version + 1)
        with self._appending:
            before = self.snapshot()
            if any(
                before.marks.get(writer) != initial.marks.get(writer)
                for writer in marks
            ):
                raise FileExistsError(
                    f"Another run has loaded {self.folder.path} in the meantime"
                )
            totals = {
                "since": before.since if before.folder else before.version + 1,
                "rows": before.rows + written.rows,
                "newest": dict(
                    sorted([*before.newest.items(), *written.newest.items()])
                ),
                "marks": before.marks | marks,
            }
            self._publish(replace(written, version=before.version + 1, **totals))
        return written.rows

    def compact(self) -> None:
        """Rewrite the table as a single plain Parquet folder with the same rows."""
        before = self.snapshot()
        if before.folder and before.version > before.since:
            written, _ = self._write(
                self._rows(list(self.parts(before))), before.version + 1
            )
            self._publish(replace(written, marks=before.marks))

    def clear(self) -> None:
        """Logically delete the table. Its files remain until retention cleanup removes them."""
        if self.exists():
            self._publish(Snapshot(self.snapshot().version + 1))

    def superseded_folders(self) -> list[str]:
        """Return the names of folders used by neither the current nor the previous snapshot."""
        # A folder with a higher version belongs to a write that may still be in progress.
        uncommitted_prefix = self._prefix(self._journal.version() + 1)
        referenced = self._needed_folders()
        return [
            n
            for n in self.folder.names()
            if "v" < n < uncommitted_prefix and n not in referenced
        ]

    def tidy(self) -> None:
        """Delete the superseded folders written by this instance, leaving those of other runs."""
        referenced = self._needed_folders() if self._written else set()
        for folder in [
            folder for folder in self._written if folder.name not in referenced
        ]:
            folder.remove()
            self._written.remove(folder)

    def _needed_folders(self) -> set[str]:
        version = self._journal.version()
        recent_snapshots = (self.snapshot(max(version - 1, 0)), self.snapshot(version))
        return {
            part.folder
            for snapshot in recent_snapshots
            for part in self.parts(snapshot)
        }

    @staticmethod
    def _prefix(version: int) -> str:
        return f"v{version:09d}"

    def _stored_parts(self) -> list[Snapshot]:
        if not (parts := list(self.parts(self.snapshot()))):
            raise MissingTableError(f"No table is stored in {self.folder.path}")
        return parts

    def _recent_parts(self, after: datetime) -> list[Snapshot]:
        return list(
            takewhile(
                lambda part: part.has_arrivals(after), self.parts(self.snapshot())
            )
        )

    def _scan(self, parts: Iterable[Snapshot]) -> DataFrame:
        paths_by_schema: dict[str, list[str]] = {}
        for part in parts:
            paths_by_schema.setdefault(part.schema, []).append(
                (self.folder / part.folder).path
            )
        spark = self.folder.spark
        return union_all(
            spark.read.schema(ddl).parquet(*paths)
            for ddl, paths in paths_by_schema.items()
        )

    def _rows(self, parts: list[Snapshot]) -> DataFrame:
        return self._scan(reversed(parts))

    def _write(
        self, df: DataFrame, version: int, counting: str = "true"
    ) -> tuple[Snapshot, int]:
        """Write a new folder. Return its snapshot and the number of rows matching `counting`."""
        target = self.folder.new_child(self._prefix(version))
        self._written.append(target)
        return self._add_files(df, Snapshot(version, version, target.name), counting)

    def _add_files(
        self, df: DataFrame, pending: Snapshot, counting: str = "true"
    ) -> tuple[Snapshot, int]:
        """Like `_write`, but append to the folder of an uncommitted snapshot."""
        timestamp_columns = [
            column for column in (INGESTED_AT, UPDATED_AT) if column in df.columns
        ]
        metric_exprs = [
            f"string(max({timestamp_expr(df, column)})) AS {column}"
            for column in timestamp_columns
        ]
        metric_exprs += ["count(1) AS rows", f"count_if({counting}) AS counted"]
        sorted_df = df.sortWithinPartitions(self._sorted_by) if self._sorted_by else df
        target = self.folder / pending.folder
        observation = Observation()
        # Observe in the write stage, where Spark counts each partition once despite retries.
        observed_df = sorted_df.observe(observation, *map(expr, metric_exprs))
        observed_df.write.parquet(target.path, mode="append", compression=PARQUET_CODEC)
        metrics = observation.get
        max_timestamps = [
            (column, metrics[column]) for column in timestamp_columns if metrics[column]
        ]
        totals = {
            "rows": pending.rows + metrics["rows"],
            "newest": dict(sorted([*pending.newest.items(), *max_timestamps])),
        }
        return replace(pending, schema=df.schema.toDDL(), **totals), metrics["counted"]

    def _publish(self, snapshot: Snapshot) -> None:
        self._journal.add(asdict(snapshot), after=snapshot.version - 1)
