"""Exactly-once streaming ingestion into raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartlake.functions.casts import as_day
from cartlake.lakehouse import Lakehouse, next_ingest_timestamp
from cartlake.schemas import INGESTED_AT
from cartlake.sources.bronze import add_ingestion_metadata
from cartlake.sources.landing import Landing
from cartlake.storage.files import Folder
from cartlake.streaming.job import FILES_PER_BATCH, StreamJob

DAY_PARTITION = "landing_day"


def landing_to_bronze(
    lake: Lakehouse,
    landing: Landing,
    source: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamJob:
    """Stream a source's new landing files into bronze, instead of using the folder cursor.

    The batch ID is committed in the same snapshot as the rows, so retries are idempotent.
    """
    table = lake.bronze.table(source)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch IDs and also gets a new query ID, so track them per query.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if batch_id > table.snapshot().marks.get(query_id, -1):
            table.append(
                add_ingestion_metadata(batch_df, next_ingest_timestamp([table])),
                {query_id: batch_id},
            )

    stream_df = landing.feed(source).stream(files_per_batch)
    return StreamJob(stream_df, append_batch, lake.stream_progress / f"ingest-{source}")


def get_new_records(batch_df: DataFrame, target: Folder) -> DataFrame:
    """Return the distinct batch rows not already in `target`, with a `landing_day` column.

    Each row identifies its landing folder, so only the partitions for those folders are read.
    """
    landing_day = expr(
        f"coalesce(string({as_day('_batch_id')}), 'none') AS {DAY_PARTITION}"
    )
    batch_partitions = {
        f"{DAY_PARTITION}={row[0]}"
        for row in batch_df.select(landing_day).distinct().collect()
    }
    paths = [
        (target / name).path for name in batch_partitions.intersection(target.names())
    ]
    if paths:
        batch_df = batch_df.subtract(
            batch_df.sparkSession.read.schema(batch_df.schema).parquet(*paths)
        )
    return batch_df.distinct().select("*", landing_day)


def deduplicate_stream(
    stream_df: DataFrame, target: Folder, checkpoint: Folder
) -> StreamJob:
    """Drop the ingestion time from bronze rows, then deduplicate and append them to `target`.

    A folder may be reloaded at any time, so `dropDuplicates` would have to keep every row ever
    seen as state. The Parquet folder `target` already holds them, partitioned by landing day.
    Retries are idempotent, because a retried batch is deduplicated against its own earlier output.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_records_df = get_new_records(batch_df, target).hint(
            "rebalance", DAY_PARTITION
        )
        new_records_df.write.partitionBy(DAY_PARTITION).mode("append").parquet(
            target.path
        )

    target.create()
    return StreamJob(stream_df.drop(INGESTED_AT), append_batch, checkpoint)
