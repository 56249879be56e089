"""Lakehouse layout: bronze tables, the warehouse and control records under a common root.

<root>/bronze/<table>/        append-only raw tables
<root>/warehouse/<table>/     silver and gold tables
<root>/control/               ingest state, control table, logs and streaming checkpoints
"""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cartlake.models.gold import CALENDAR
from cartlake.models.warehouse import Warehouse
from cartlake.schemas import SOURCES
from cartlake.session import create_local_dataframe
from cartlake.sources.bronze import Bronze
from cartlake.storage.editions import get_current_version_folder, new_edition
from cartlake.storage.files import Folder
from cartlake.storage.journal import Journal
from cartlake.storage.run_log import RunLog, utc_now
from cartlake.storage.scratch import create_scratch_folder
from cartlake.storage.tables import Table


class StoredBronze(Bronze):
    """The bronze tables that the ingest jobs append to."""

    def __init__(self, folder: Folder):
        super().__init__(self._read)
        self.folder = folder
        self._tables: dict[str, Table] = {}

    def destination(self, name: str) -> Table:
        """Return a bronze table by its table name, such as `bronze_orders`."""
        return self._tables.setdefault(name, Table(self.folder / name))

    def table(self, source: str) -> Table:
        return self.destination(SOURCES[source].bronze_table)

    def arrivals(self, source: str, after: datetime | None) -> DataFrame | None:
        return (
            self.read(source) if after is None else self.table(source).arrivals(after)
        )

    def tables(self) -> list[Table]:
        return [self.destination(name) for name in self.folder.names()]

    def _read(self, source: str) -> DataFrame:
        table = self.table(source)
        if table.exists():
            return table.read()
        return create_local_dataframe(
            self.folder.spark, [], SOURCES[source].bronze_schema
        )


def next_ingest_timestamp(tables: Iterable[Table]) -> datetime:
    """Return an ingestion timestamp after every table's watermark, even if the clock moved back.

    Builds only read rows strictly above their watermark, so reusing a timestamp would skip rows.
    """
    watermarks = filter(None, (table.watermark() for table in tables))
    return max(
        [
            utc_now(),
            *(watermark + timedelta(microseconds=1) for watermark in watermarks),
        ]
    )


class Lakehouse:
    """A handle to a lakehouse. All state is persisted, so a new instance can resume earlier work."""

    def __init__(
        self, spark: SparkSession, root: str, calendar: Sequence[date] = CALENDAR
    ):
        """`calendar` holds the first and last dates allowed in `dim_date`."""
        self.spark = spark
        self.root = Folder(spark, root)
        self.bronze = StoredBronze(self.root / "bronze")
        self.warehouse = Warehouse(self.root / "warehouse", calendar)
        self.ingest_state = Journal(self.root / "control/ingest_state")
        self.ingest_control = Journal(self.root / "control/ingest_control")
        self.replay_log = Journal(self.root / "control/replay_log")
        self.run_log = RunLog(self.root / "control/run_log")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in the session's shared scratch folder."""
        return cls(spark, create_scratch_folder(spark, "lakehouse").path)

    @property
    def stream_progress(self) -> Folder:
        return get_current_version_folder(self.root / "control/streams")

    def tables(self) -> list[Table]:
        """Return the tables from all layers."""
        return [*self.bronze.tables(), *self.warehouse.tables.values()]

    def discard_bronze(self) -> None:
        """Clear all ingested data. State is reset first so no cursor is ever ahead of the data."""
        self.ingest_state.add({})
        with new_edition(self.root / "control/streams") as checkpoint_folder:
            checkpoint_folder.create()
        for table in self.bronze.tables():
            table.clear()
