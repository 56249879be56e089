"""The landing zone: raw Parquet files delivered by the sources, partitioned by date.

    <root>/landing/<yyyy-MM-dd>/<source>.parquet            daily sources, as delivered
    <root>/landing/<source>.parquet/batch=<yyyy-MM-dd>/     daily sources, partitioned by Spark
    <root>/landing/_reference/<source>.parquet              reference sources
    <root>/landing/_meta.json                               backfill cutoff

A `<source>.parquet` may be a single file or a folder of part files.
"""

import logging
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.casts import as_day
from cartlake.operators.packing import pack_strings, get_string_columns, unpack_strings
from cartlake.schemas import REFERENCE_FOLDER, SOURCES
from cartlake.storage.editions import get_current_version_folder
from cartlake.storage.files import PARQUET_CODEC, Folder

log = logging.getLogger(__name__)

LANDING_PATH = "landing"
METADATA_FILE = f"{LANDING_PATH}/_meta.json"

# Late-arriving files may have old modification times, and streams skip such files by default.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_DATE_GLOB = "????-??-??"
_FILE_DATE_EXPR = (
    "regexp_extract(_metadata.file_path, '[/=](....-..-..)/[^/]+(/[^/]+)?$')"
)


def _is_iso_date(name: str) -> bool:
    try:
        return date.fromisoformat(name).isoformat() == name
    except ValueError:
        return False


@dataclass(frozen=True)
class LandingMetadata:
    """The split of date partitions into the backfill (through `cutoff`) and the replay queue."""

    cutoff: date
    backfill_days: int
    replay_days: int
    inclusive: bool = True


@dataclass(frozen=True)
class Feed:
    """A source's landing files. The schema is inferred from the files if none is declared."""

    zone: Folder
    file_name: str
    daily: bool
    schema: str | None

    @property
    def location(self) -> Folder:
        return self.zone / self.file_name

    def folders(self) -> list[str]:
        """Return the sorted names of the landing folders that contain this source's files.

        Folders named with an invalid date are skipped with a warning.
        """
        if not self.daily:
            return [REFERENCE_FOLDER] if self.location.exists() else []
        partition_matches = (
            re.fullmatch("batch=(.*)", name) for name in self.location.names()
        )
        names = {match[1] for match in partition_matches if match} | self._delivered()
        valid_dates = set(filter(_is_iso_date, names))
        for name in sorted(names - valid_dates):
            log.warning(
                "Passing over %s of %s, which is no day", name, self.location.path
            )
        return sorted(valid_dates)

    def read(self, folders: Sequence[str]) -> DataFrame:
        """Read the given folders, adding the `_source_file` and `_batch_id` lineage columns."""
        reader = self.zone.spark.read
        reader = (
            reader.schema(self.schema)
            if self.schema
            else reader.option("mergeSchema", True)
        )
        if not self.daily:
            return self._with_origin(reader.parquet(self.location.path))
        delivered_dates = self._delivered()
        paths = [
            f"{self.zone.path}/{day}/{self.file_name}"
            for day in folders
            if day in delivered_dates
        ]
        paths += [
            f"{self.location.path}/batch={day}"
            for day in folders
            if day not in delivered_dates or self.location.exists(f"batch={day}")
        ]
        return self._with_origin(reader.parquet(*paths))

    def stream(self, files_per_batch: int) -> DataFrame:
        """Stream existing and new files, adding `_source_file` and `_batch_id`."""
        layouts = [
            f"{_DATE_GLOB}/{self.file_name}",
            f"{self.file_name}/batch={_DATE_GLOB}",
        ]
        # A glob pattern lets the stream start before the source has delivered any files.
        pattern = f"{self.zone.path}/{{{','.join(layouts) if self.daily else self.file_name}}}"
        reader = self.zone.spark.readStream.schema(self.schema)
        reader = reader.options(
            maxFilesPerTrigger=files_per_batch, **UNLIMITED_FILE_AGE_OPTIONS
        )
        df = self._with_origin(reader.parquet(pattern))
        return df.filter(f"{as_day('_batch_id')} IS NOT NULL") if self.daily else df

    def write(self, rows: DataFrame) -> None:
        """Append rows. For daily sources, partition by `batch` and drop rows where it is null."""
        if not self.daily:
            rows.write.mode("append").parquet(
                self.location.path, compression=PARQUET_CODEC
            )
            return
        id_columns = get_string_columns(
            rows, [name for name in rows.columns if name.endswith("_id")]
        )
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        rebalanced_df = pack_strings(rows.filter("batch IS NOT NULL"), id_columns).hint(
            "rebalance", "batch"
        )
        writer = (
            unpack_strings(rebalanced_df, id_columns)
            .write.partitionBy("batch")
            .mode("append")
        )
        writer.parquet(self.location.path, compression=PARQUET_CODEC)

    def _delivered(self) -> set[str]:
        return {
            path.split("/")[-2]
            for path in self.zone.glob(f"{_DATE_GLOB}/{self.file_name}")
        }

    def _with_origin(self, rows: DataFrame) -> DataFrame:
        batch_id_expr = _FILE_DATE_EXPR if self.daily else f"'{REFERENCE_FOLDER}'"
        return rows.selectExpr(
            "*", "_metadata.file_path AS _source_file", f"{batch_id_expr} AS _batch_id"
        )


def get_default_location(source: str) -> tuple[str, str]:
    """Return a declared source's default path, relative to the landing root, and file name."""
    path = (
        LANDING_PATH if SOURCES[source].daily else f"{LANDING_PATH}/{REFERENCE_FOLDER}"
    )
    return path, f"{source}.parquet"


@dataclass(frozen=True)
class Landing:
    root: Folder

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Landing":
        return cls(get_current_version_folder(Folder(spark, path)))

    def feed(self, source: str) -> Feed:
        return self.feed_at(
            source, *get_default_location(source), daily=SOURCES[source].daily
        )

    def feed_at(self, source: str, path: str, file_name: str, daily: bool) -> Feed:
        """Return a feed at a custom location. The source does not have to be in `SOURCES`."""
        schema = SOURCES[source].landing_schema if source in SOURCES else None
        return Feed(self.root / path, file_name, daily, schema)

    def is_empty(self) -> bool:
        """Return whether only metadata, source folders (assumed empty) and hidden entries exist."""
        entries = [*self.root.names(), *(self.root / LANDING_PATH).names()]
        expected = {
            *METADATA_FILE.split("/"),
            *(get_default_location(source)[1] for source in SOURCES),
        }
        return all(name in expected or name.startswith(".") for name in entries)

    def metadata(self) -> LandingMetadata | None:
        if not self.root.exists(METADATA_FILE):
            return None
        record = self.root.read_json(METADATA_FILE)
        return LandingMetadata(
            **{**record, "cutoff": date.fromisoformat(record["cutoff"])}
        )

    def write_metadata(self, cutoff: date) -> LandingMetadata:
        """Write the cutoff and the number of order dates to backfill and to replay."""
        order_dates = self.feed("orders").folders()
        backfill_days = sum(day <= cutoff.isoformat() for day in order_dates)
        metadata = LandingMetadata(
            cutoff,
            backfill_days=backfill_days,
            replay_days=len(order_dates) - backfill_days,
        )
        self.root.create_json(METADATA_FILE, asdict(metadata))
        return metadata
