"""Bronze readers that give models the same interface regardless of storage format."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlake.functions.casts import as_stamp
from cartlake.functions.literals import time_literal
from cartlake.schemas import INGESTED_AT, LINEAGE_COLUMNS, SOURCES
from cartlake.sources.drifting import read_with_merged_schema
from cartlake.sources.fixture_csv import read_fixture
from cartlake.storage.editions import get_current_version_folder
from cartlake.storage.files import Folder


def format_ingestion_timestamp(ingested_at: datetime) -> str:
    """Format a UTC ingestion timestamp as the ISO 8601 string stored in bronze."""
    return ingested_at.replace(tzinfo=UTC).isoformat(timespec="microseconds")


def add_ingestion_metadata(df: DataFrame, ingested_at: datetime) -> DataFrame:
    """Add the run's ingestion timestamp to landing rows that already have lineage columns."""
    ingested_at_expr = f"'{format_ingestion_timestamp(ingested_at)}' AS {INGESTED_AT}"
    return df.selectExpr(
        f"* EXCEPT ({', '.join(LINEAGE_COLUMNS)})", ingested_at_expr, *LINEAGE_COLUMNS
    )


def conform_to_bronze_schema(df: DataFrame, source: str) -> DataFrame:
    """Select and cast columns to match the bronze schema, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f.name if f.name in existing_columns else 'NULL'} AS {f.dataType.simpleString()})"
            f" AS {f.name}"
            for f in StructType.fromDDL(SOURCES[source].bronze_schema)
        )
    )


def get_bronze_path(folder: str, source: str) -> str:
    return f"{folder}/{SOURCES[source].bronze_table}.parquet"


class Bronze:
    """The nine bronze tables, accessed through a function from source name to DataFrame."""

    def __init__(self, read: Callable[[str], DataFrame]):
        self.read = read

    @staticmethod
    def in_folder(spark: SparkSession, path: str) -> "Bronze":
        """Read Parquet files or folders at `<path>/bronze_<source>.parquet`."""

        def read(source: str) -> DataFrame:
            reader = spark.read.schema(SOURCES[source].bronze_schema)
            return reader.parquet(get_bronze_path(path, source))

        return Bronze(read)

    @staticmethod
    def in_drifting_folder(spark: SparkSession, path: str) -> "Bronze":
        """Like `in_folder`, but handle schema drift in columns and numeric types."""

        def read(source: str) -> DataFrame:
            return conform_to_bronze_schema(
                read_with_merged_schema(spark, get_bronze_path(path, source)), source
            )

        return Bronze(read)

    @staticmethod
    def in_catalog(spark: SparkSession, namespace: str) -> "Bronze":
        """Read the catalog tables `<namespace>.bronze_<source>`, in any format Spark supports."""

        def read(source: str) -> DataFrame:
            return conform_to_bronze_schema(
                spark.table(f"{namespace}.{SOURCES[source].bronze_table}"), source
            )

        return Bronze(read)

    @staticmethod
    def in_fixture(spark: SparkSession, path: str) -> "Bronze":
        """Read the CSV fixtures most recently exported to `path`."""
        version_folder = get_current_version_folder(Folder(spark, path))
        return Bronze(lambda source: read_fixture(spark, version_folder.path, source))

    def arrivals(self, source: str, after: datetime | None) -> DataFrame | None:
        """Return rows ingested strictly later than `after`, or None if known to be empty."""
        df = self.read(source)
        if after is None:
            return df
        # Timestamps are ISO strings, so a string predicate lets Parquet statistics skip old files.
        df = df.filter(f"{INGESTED_AT} >= '{after.date()}'")
        return df.filter(f"{as_stamp(INGESTED_AT)} > {time_literal(after)}")

    def as_of(self, timestamp: datetime | None) -> "Bronze":
        """Return a snapshot just before `timestamp`. Bronze is append-only, so a filter suffices."""
        if timestamp is None:
            return self
        next_day = timestamp.date() + timedelta(days=1)
        predicate = f"{INGESTED_AT} < '{next_day}' AND {as_stamp(INGESTED_AT)} < {time_literal(timestamp)}"
        return Bronze(lambda source: self.read(source).filter(predicate))


BRONZE_READERS = {
    "folder": Bronze.in_folder,
    "drifting": Bronze.in_drifting_folder,
    "catalog": Bronze.in_catalog,
    "fixture": Bronze.in_fixture,
}


def open_bronze(spark: SparkSession, reader_type: str, location: str) -> Bronze:
    """Open bronze at `location`. `reader_type` must be a key of `BRONZE_READERS`."""
    if reader_type not in BRONZE_READERS:
        raise ValueError(
            f"Unknown bronze form {reader_type!r}; choose from {', '.join(BRONZE_READERS)}"
        )
    return BRONZE_READERS[reader_type](spark, location)
