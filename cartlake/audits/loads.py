"""Ingestion audits based on bronze ingestion metadata and the run log.

Bronze is aggregated to one row per run or batch first, which keeps window partitions small.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lag,
    percentile_approx,
    row_number,
    when,
)

from cartlake.functions.calendar import hours_between
from cartlake.functions.casts import as_day, as_stamp
from cartlake.operators.stacking import union_with_label, union_all
from cartlake.schemas import INGESTED_AT, DAILY_SOURCES, SOURCES, UPDATED_AT
from cartlake.sources.bronze import Bronze
from cartlake.storage.scratch import materialize


def _union_sources(bronze: Bronze, sources: Iterable[str], *columns: str) -> DataFrame:
    return union_with_label(
        "table_name", {s: bronze.read(s).select(*columns) for s in sources}
    )


def batch_inventory(bronze: Bronze, manifest: DataFrame, cutoff: date) -> DataFrame:
    """List each daily batch in the manifest or bronze, with its sequence number and gap in days."""
    batch_counts = (
        _union_sources(bronze, DAILY_SOURCES, "_batch_id")
        .groupBy("table_name", "_batch_id")
        .count()
    )
    batch_entries = union_all(
        [
            batch_counts.selectExpr(f"{as_day('_batch_id')} AS batch_date", "count"),
            manifest.selectExpr("batch_date", "true AS listed"),
        ]
    )
    batches = (
        batch_entries.groupBy("batch_date")
        .agg(
            expr("count(listed) > 0 AS in_manifest"),
            expr("count(count) AS source_count"),
            expr("coalesce(sum(count), 0) AS row_count"),
        )
        .filter("batch_date IS NOT NULL")
    )
    date_window = Window.orderBy("batch_date")
    return batches.select(
        "batch_date",
        row_number().over(date_window).cast("bigint").alias("batch_number"),
        datediff("batch_date", lag("batch_date").over(date_window)).alias("gap_days"),
        "in_manifest",
        when(col("batch_date") <= cutoff, "backfill")
        .otherwise("replay")
        .alias("phase"),
        "source_count",
        "row_count",
    )


def run_history(bronze: Bronze) -> DataFrame:
    """Return one row per source and ingestion run, showing reloaded batches and gaps between runs."""
    batch_loads = (
        _union_sources(bronze, SOURCES, INGESTED_AT, "_batch_id", UPDATED_AT)
        .groupBy("table_name", INGESTED_AT, "_batch_id")
        .agg(count("*").alias("rows"), F.max(UPDATED_AT).alias(UPDATED_AT))
        .withColumn("ingested_at", expr(as_stamp(INGESTED_AT)))
    )
    first_ingested_at = F.min("ingested_at").over(
        Window.partitionBy("table_name", "_batch_id")
    )
    runs = (
        batch_loads.withColumn(
            "reloaded", when(col("ingested_at") > first_ingested_at, col("_batch_id"))
        )
        .groupBy("table_name", "ingested_at")
        .agg(
            F.sum("rows").alias("rows_written"),
            count_distinct("_batch_id").alias("batch_count"),
            count_distinct("reloaded").alias("reloaded_batch_count"),
            F.max(UPDATED_AT).alias("last_updated_at"),
        )
    )
    run_window = Window.partitionBy("table_name").orderBy("ingested_at")
    return runs.withColumn("previous", lag("ingested_at").over(run_window)).select(
        "table_name",
        "ingested_at",
        "rows_written",
        F.sum("rows_written").over(run_window).alias("total_rows"),
        "batch_count",
        "reloaded_batch_count",
        "last_updated_at",
        expr(hours_between("previous", "ingested_at")).alias("hours_since_previous"),
    )


def lifecycle_watermark_losses(bronze: Bronze) -> DataFrame:
    """Count the rows an `updated_at` watermark would have dropped, per daily source and run."""
    bronze_df = _union_sources(
        bronze, DAILY_SOURCES, INGESTED_AT, UPDATED_AT
    ).selectExpr("table_name", f"{as_stamp(INGESTED_AT)} AS ingested_at", UPDATED_AT)
    run_keys = ["table_name", "ingested_at"]
    run_window = Window.partitionBy("table_name").orderBy("ingested_at")
    previous_watermark = F.max("newest").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Materialize the watermarks so Spark knows their size and can join without shuffling bronze.
    watermarks = materialize(
        bronze_df.groupBy(*run_keys)
        .agg(F.max(UPDATED_AT).alias("newest"))
        .select(*run_keys, previous_watermark.alias("updated_watermark"))
    )
    lost_condition = f"updated_watermark IS NOT NULL AND ({UPDATED_AT} > updated_watermark) IS NOT TRUE"
    return (
        bronze_df.join(watermarks, run_keys, "left")
        .groupBy(*run_keys)
        .agg(
            count("*").alias("arrived_rows"),
            F.max("updated_watermark").alias("updated_watermark"),
            expr(f"count_if({lost_condition}) AS lost_rows"),
            expr(f"count_if({UPDATED_AT} > ingested_at) AS future_rows"),
        )
    )


def summarize_run_costs(run_log: DataFrame) -> DataFrame:
    """Summarize rows and duration per job and run type, including their ratio to a full run."""
    run_stats = run_log.groupBy("job", "run_type").agg(
        count("*").alias("run_count"),
        expr("count_if(NOT succeeded) AS failed_runs"),
        F.sum("rows_written").alias("rows_written"),
        avg("rows_written").alias("rows_per_run"),
        percentile_approx("duration_seconds", 0.5).alias("median_seconds"),
        expr("try_divide(sum(rows_written), sum(duration_seconds)) AS rows_per_second"),
    )

    def full_run_ratio_sql(column: str) -> str:
        full_run_value = (
            f"max(if(run_type = 'full', {column}, NULL)) OVER (PARTITION BY job)"
        )
        return f"try_divide({column}, {full_run_value})"

    return run_stats.selectExpr(
        "*",
        f"{full_run_ratio_sql('rows_per_run')} AS share_of_full_rows",
        f"{full_run_ratio_sql('median_seconds')} AS share_of_full_seconds",
    )
