"""Partition the static dump into daily folders to simulate an incremental source for ingestion."""

from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from cartlake.functions.literals import time_literal
from cartlake.operators.stacking import union_with_label
from cartlake.schemas import DAILY_SOURCES, DEFAULT_CUTOFF, SOURCES, UPDATED_AT
from cartlake.session import (
    limit_listing_parallelism,
    run_in_parallel,
    run_in_parallel_by_item,
    create_local_dataframe,
)
from cartlake.sources.clocks import (
    ORDER_JOIN_KEYS,
    get_order_timestamps,
    with_landing_timestamps,
)
from cartlake.sources.dump import Dump
from cartlake.sources.landing import Landing
from cartlake.storage.editions import new_edition
from cartlake.storage.files import Folder
from cartlake.storage.scratch import materialize, temporary_folder


def write_landing_from_dump(
    dump: Dump,
    root: Folder,
    cutoff: date = DEFAULT_CUTOFF,
    late_days: int | None = None,
) -> Landing:
    """Write a new landing zone under `root`, replacing any existing one once the write completes.

    Child rows are partitioned by their order's date, and rows without a date are dropped. Data is
    not cleaned or deduplicated. `late_days` simulates a late arrival with `resend_late_order`.
    """
    spark = root.spark
    with temporary_folder(spark, "order-clock") as temp_dir, new_edition(
        root
    ) as version_dir:
        landing = Landing(version_dir)
        order_timestamps = materialize(
            get_order_timestamps(dump).filter("order_date IS NOT NULL"), temp_dir
        )

        def write_source(source: str) -> None:
            df = with_landing_timestamps(source, dump.read(source), order_timestamps)
            feed = landing.feed(source)
            feed.write(df.selectExpr("*", "order_date AS batch") if feed.daily else df)

        run_in_parallel(spark, write_source, SOURCES)
        if late_days is not None:
            resend_late_order(landing, late_days)
        landing.write_metadata(cutoff)
    return landing


def resend_late_order(landing: Landing, days_back: int) -> date | None:
    """Redeliver an old order and its child rows in a new folder after the latest one.

    The rows keep their `order_date` but get a newer `updated_at`, so the next build must restate
    a closed day. Uses the first order in the folder `days_back` days before the latest, falling
    back to the earliest folder if that day has none. Returns the new folder's date.
    """
    days = landing.feed("orders").folders()
    if not days:
        return None
    last_day = date.fromisoformat(days[-1])
    candidates = {
        days[0],
        (last_day - timedelta(days=days_back)).isoformat(),
    }.intersection(days)
    orders = (
        landing.feed("orders").read(sorted(candidates)).filter("order_id IS NOT NULL")
    )
    order = orders.orderBy(desc("_batch_id"), "order_id", "customer_id").first()
    if order is None:
        return None
    old_day = order["_batch_id"]
    new_day = last_day + timedelta(days=1)
    new_updated_at = expr(time_literal(datetime.combine(new_day, time(12))))

    def resend_source(source: str) -> None:
        feed = landing.feed(source)
        join_key = ORDER_JOIN_KEYS.get(source, "order_id")
        if old_day in feed.folders():
            df = feed.read([old_day]).filter(col(join_key) == order[join_key])
            restated_df = df.withColumns(
                {UPDATED_AT: new_updated_at, "batch": lit(new_day)}
            )
            feed.write(restated_df.drop("_source_file", "_batch_id"))

    run_in_parallel(landing.root.spark, resend_source, DAILY_SOURCES)
    return new_day


def summarize_folders(dfs_by_source: dict[str, DataFrame]) -> DataFrame:
    """Return the row count and max `updated_at` per source and folder of landing or bronze data."""
    timestamp_dfs = {
        source: df.select("_batch_id", UPDATED_AT)
        for source, df in dfs_by_source.items()
    }
    return (
        union_with_label("table_name", timestamp_dfs)
        .groupBy("table_name", col("_batch_id").alias("batch_id"))
        .agg(count("*").alias("row_count"), F.max(UPDATED_AT).alias("last_updated_at"))
    )


def read_landing(
    landing: Landing, only: Collection[str] | None = None
) -> dict[str, DataFrame]:
    """Read landing into one DataFrame per source, optionally limited to the folders in `only`."""
    spark = landing.root.spark

    def read_source(source: str) -> DataFrame:
        feed = landing.feed(source)
        if folders := [
            folder for folder in feed.folders() if only is None or folder in only
        ]:
            return feed.read(folders)
        return create_local_dataframe(
            spark, [], f"{feed.schema}, _source_file STRING, _batch_id STRING"
        )

    with limit_listing_parallelism(spark):
        return run_in_parallel_by_item(spark, read_source, SOURCES)
