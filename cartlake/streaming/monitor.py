"""Monitor the data quality of order lines at ingestion, before any build processes them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from cartlake.functions.casts import as_day
from cartlake.models.staging import stage_source
from cartlake.schemas import INGESTED_AT
from cartlake.storage.files import Folder
from cartlake.storage.keyed import KeyedTable
from cartlake.streaming.job import StreamJob

MONITOR_KEY = "arrival_date"

# Spark commits a state store per shuffle partition in every batch, and state is one row per day.
NUM_STATE_PARTITIONS = 4


def compute_arrival_quality(raw_items: DataFrame) -> DataFrame:
    """Compute data quality metrics for bronze order lines per ingestion date.

    Counts all rows, late-arriving rows, and rows with null keys, negative amounts or null amounts.
    """
    return (
        stage_source(raw_items, "order_items")
        .groupBy(expr(f"date({INGESTED_AT})").alias(MONITOR_KEY))
        .agg(
            count("*").alias("row_count"),
            expr(
                "count(1) - count(order_id, order_item_id, product_id) AS keyless_rows"
            ),
            expr("count_if(price < 0 OR freight_value < 0) AS negative_rows"),
            expr(
                "count_if(price IS NULL OR freight_value IS NULL) AS missing_amount_rows"
            ),
            expr(f"count_if(order_date < {as_day('_batch_id')}) AS late_rows"),
        )
    )


def monitor_arrivals(
    read_items_stream: Callable[[SparkSession], DataFrame],
    metrics_table: KeyedTable,
    checkpoint: Folder,
) -> StreamJob:
    """Upsert the results of `compute_arrival_quality` into a table keyed by `MONITOR_KEY`.

    Spark keeps the running counts as state, one row per day. Each batch emits the new totals for
    the days it changed, so writes are idempotent. The bronze stream is read in a separate session,
    so that its low shuffle partition count does not affect other jobs.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics_table.upsert(batch_df)
        metrics_table.tidy()

    session = checkpoint.spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", NUM_STATE_PARTITIONS)
    return StreamJob(
        compute_arrival_quality(read_items_stream(session)),
        upsert_batch,
        checkpoint,
        "update",
    )
