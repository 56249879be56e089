"""The run log: one JSON record per run, for comparing row counts and durations across loads."""

import json
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from cartlake.session import create_local_dataframe
from cartlake.storage.files import Folder

SCHEMA = """
    run_id STRING, job STRING, run_type STRING, table_name STRING, batch_date DATE,
    rows_read BIGINT, rows_written BIGINT, succeeded BOOLEAN, duration_seconds DOUBLE,
    started_at TIMESTAMP_NTZ, finished_at TIMESTAMP_NTZ, details STRING,
    tables ARRAY<STRUCT<
        table_name: STRING, layer: STRING, rows_written: BIGINT, succeeded: BOOLEAN,
        started_at: TIMESTAMP_NTZ, finished_at: TIMESTAMP_NTZ, duration_seconds: DOUBLE>>
"""


def utc_now() -> datetime:
    """Return the current UTC time, timezone-naive like all lakehouse timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass
class TableRun:
    """Metrics for one table within a run."""

    table_name: str
    layer: str
    started_at: str
    finished_at: str | None = None
    duration_seconds: float = 0.0
    rows_written: int = 0
    succeeded: bool = False


@dataclass
class Run:
    """Metrics for one job run, populated by the job as it executes."""

    job: str
    run_type: str
    table_name: str | None = None
    batch_date: date | None = None
    rows_read: int | None = None
    rows_written: int = 0
    succeeded: bool = True
    duration_seconds: float = 0.0
    details: dict = field(default_factory=dict)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    tables: list[TableRun] = field(default_factory=list)

    @contextmanager
    def table(self, name: str, layer: str) -> Iterator[TableRun]:
        """Time the work on one table, so that slow or stale tables can be identified later."""
        started_at = utc_now()
        self.tables.append(table_run := TableRun(name, layer, started_at.isoformat()))
        try:
            yield table_run
            table_run.succeeded = True
        finally:
            finished_at = max(utc_now(), started_at)
            table_run.finished_at = finished_at.isoformat()
            table_run.duration_seconds = (finished_at - started_at).total_seconds()


class RunLog:
    """A log with one file per run, so concurrent jobs never write to the same file."""

    def __init__(self, folder: Folder):
        self._folder = folder

    @contextmanager
    def run(self, job: str, run_type: str, **run_fields) -> Iterator[Run]:
        """Time the block and log the run, marking it as failed if the block raises."""
        run = Run(job, run_type, **run_fields)
        started_at = utc_now()
        timer_start = time.perf_counter()
        try:
            yield run
        except Exception as error:
            run.succeeded = False
            run.details["error"] = f"{type(error).__name__}: {error}".splitlines()[0]
            raise
        finally:
            run.duration_seconds = time.perf_counter() - timer_start
            record = {
                **asdict(run),
                "details": json.dumps(run.details, default=str),
                "started_at": started_at.isoformat(),
                "finished_at": utc_now().isoformat(),
            }
            self._folder.create_json(f"{run.run_id}.json", record)

    def read(self) -> DataFrame:
        """Return one row per run."""
        return self._records().drop("tables")

    def by_table(self) -> DataFrame:
        """Return one row per table processed in each run."""
        return self._records().selectExpr(
            "run_id", "run_type", "batch_date", "inline(tables)"
        )

    def _records(self) -> DataFrame:
        spark = self._folder.spark
        if not self._folder.exists():
            return create_local_dataframe(spark, [], SCHEMA)
        return spark.read.schema(SCHEMA).json(self._folder.path)
