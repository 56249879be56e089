"""Streaming jobs, each combining a streaming DataFrame, a sink and a checkpoint location."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartlake.schemas import SOURCES
from cartlake.session import limit_listing_parallelism, run_in_parallel
from cartlake.sources.landing import UNLIMITED_FILE_AGE_OPTIONS
from cartlake.storage.files import Folder

FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class StreamJob:
    """A streaming job. `write_batch` must be idempotent, as a restart may replay the last batch."""

    rows: DataFrame
    write_batch: Callable[[DataFrame, int], None]
    progress: Folder
    output_mode: str = "append"

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query with a trigger, such as `processingTime="5 minutes"`."""
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self.write_batch
        )
        # A query copies the session config when it starts.
        with limit_listing_parallelism(self.rows.sparkSession):
            return writer.trigger(**trigger).start(
                checkpointLocation=self.progress.path
            )

    def catch_up(self) -> None:
        """Process all available data in micro-batches, then stop."""
        with limit_listing_parallelism(self.rows.sparkSession):
            self.start(availableNow=True).awaitTermination()


def run_streams(jobs: Sequence[StreamJob], every: str | None = None) -> None:
    """Run jobs concurrently until caught up or, given a trigger interval, until one fails."""
    spark = jobs[0].rows.sparkSession
    with limit_listing_parallelism(spark):
        if every is None:
            run_in_parallel(spark, StreamJob.catch_up, jobs)
            return
        spark.streams.resetTerminated()
        queries = [job.start(processingTime=every) for job in jobs]
        try:
            spark.streams.awaitAnyTermination()
        finally:
            for query in queries:
                query.stop()


def read_bronze_stream(
    spark: SparkSession, path: str, source: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files under `path` using the source's bronze schema."""
    reader = spark.readStream.schema(SOURCES[source].bronze_schema)
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch, **UNLIMITED_FILE_AGE_OPTIONS
    )
    return reader.parquet(path, recursiveFileLookup=True)
