"""Standalone audit queries over a directory of bronze tables."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.audits import loads, restatement
from cartlake.models.silver import SILVER_MODELS
from cartlake.models.warehouse import Derived, with_upstream
from cartlake.plans.history import BACKFILL_CUTOFF, build_incremental_warehouse
from cartlake.schemas import DEFAULT_CUTOFF
from cartlake.sources.bronze import Bronze


def ingest_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each source's run history from its ingestion timestamps."""
    return loads.run_history(Bronze.in_folder(spark, data_dir))


def watermark_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that watermarking on event time instead of ingestion time would drop."""
    return loads.lifecycle_watermark_losses(Bronze.in_folder(spark, data_dir))


def incremental_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the incrementally built item fact table and its silver inputs against a full rebuild."""
    incremental = build_incremental_warehouse(spark, data_dir, "fct_order_items")
    rebuilt = Derived.from_folder(spark, data_dir)
    return restatement.drift_report(
        incremental, rebuilt, with_upstream(["fct_order_items"])
    )


def late_arrival_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily sales as of the backfill with current values, for dates through the cutoff."""
    bronze = Bronze.in_folder(spark, data_dir)
    before_df = Derived(spark, bronze.as_of(BACKFILL_CUTOFF)).read("fct_daily_sales")
    after_df = Derived(spark, bronze).read("fct_daily_sales")
    return restatement.compare_closed_days(before_df, after_df, DEFAULT_CUTOFF)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status history, with validity intervals based on ingestion time."""
    raw_orders = Bronze.in_folder(spark, data_dir).read("orders")
    return restatement.status_history(
        SILVER_MODELS["silver_orders"].versions(raw_orders)
    )
