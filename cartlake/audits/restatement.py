"""Audits of how late-arriving data, reloads and incremental builds affect the warehouse."""

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import col, expr, lag, lead, row_number

from cartlake.lakehouse import Lakehouse
from cartlake.models.measures import measure_columns
from cartlake.models.silver import SILVER_MODELS
from cartlake.models.warehouse import (
    DAILY_SALES,
    FACT,
    PRIMARY_KEYS,
    Derived,
    TableReader,
    Warehouse,
)
from cartlake.operators.diff import diff_by_key
from cartlake.operators.latest import latest_by_key
from cartlake.operators.stacking import union_with_label
from cartlake.schemas import INGESTED_AT, UPDATED_AT
from cartlake.session import run_in_parallel_by_item

_REVENUE_COLUMNS = {FACT: "price", DAILY_SALES: "revenue"}
_RESTATED_METRICS = {
    "items": "order_item_count",
    "revenue": "revenue",
    "canceled": "canceled_item_count",
}


def drift_report(
    incremental: TableReader, rebuilt: TableReader, table_names: Iterable[str]
) -> DataFrame:
    """Return the keys of rows that differ between the incremental tables and a full rebuild."""
    table_names = list(table_names)
    if isinstance(rebuilt, Derived):
        rebuilt = replace(rebuilt, whole=frozenset(table_names))

    def diff_table(name: str) -> DataFrame:
        grain = SILVER_MODELS[name].grain if name in SILVER_MODELS else ()
        diff_df = diff_by_key(
            incremental.read(name), rebuilt.read(name), PRIMARY_KEYS[name], grain
        )
        return diff_df.withColumn("row_key", col("row_key").cast("string"))

    return union_with_label(
        "table_name", {name: diff_table(name) for name in table_names}
    )


def _before_after_aggregates(*metrics: str) -> list[Column]:
    return [
        expr(
            f"sum(if(side = '{side}', {_RESTATED_METRICS[metric]}, 0)) AS {metric}_{side}"
        )
        for metric in metrics
        for side in ("before", "after")
    ]


def compare_closed_days(
    before_df: DataFrame, after_df: DataFrame, closed_through: date
) -> DataFrame:
    """Compare two daily sales snapshots for dates on or before `closed_through`."""
    combined_df = union_with_label("side", {"before": before_df, "after": after_df})
    closed_days_df = combined_df.filter(col("order_date") <= closed_through)
    return closed_days_df.groupBy("order_date").agg(
        *_before_after_aggregates(*_RESTATED_METRICS)
    )


def measure_reload_impact(
    before_df: DataFrame, after_df: DataFrame, reloaded_items: DataFrame
) -> DataFrame:
    """Compare daily sales before and after a reload, and count the fact rows it wrote per day."""
    reloaded_dates = reloaded_items.select("order_date")
    combined_df = union_with_label(
        "side", {"before": before_df, "after": after_df, "reload": reloaded_dates}
    )
    return combined_df.groupBy("order_date").agg(
        *_before_after_aggregates("items", "revenue"),
        expr("count_if(side = 'reload') AS reloaded_items"),
    )


def table_totals(warehouse: Warehouse) -> dict[str, Row]:
    """Compute `row_count`, `last_updated_at` and `revenue` from each table's stored rows."""

    def compute_totals(name: str) -> Row:
        df = warehouse.read(name)
        last_updated_expr = f"max({UPDATED_AT})" if UPDATED_AT in df.columns else "NULL"
        revenue_expr = (
            f"coalesce(sum({_REVENUE_COLUMNS[name]}), 0)"
            if name in _REVENUE_COLUMNS
            else "NULL"
        )
        agg_exprs = (
            "count(1) AS row_count",
            f"{last_updated_expr} AS last_updated_at",
            f"{revenue_expr} AS revenue",
        )
        return df.selectExpr(*agg_exprs).first()

    return run_in_parallel_by_item(warehouse.spark, compute_totals, warehouse.tables)


def status_history(order_versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of order status, with validity based on ingestion time.

    Versions are first deduplicated to one per order and ingestion run, so the size of each
    window partition is bounded by the number of runs.
    """
    latest_per_run = latest_by_key(
        order_versions,
        ["order_id", INGESTED_AT],
        [UPDATED_AT],
        ["order_id", INGESTED_AT, "order_status"],
    )
    order_window = Window.partitionBy("order_id").orderBy(INGESTED_AT)
    is_unchanged = col("order_status").eqNullSafe(
        lag("order_status").over(order_window)
    )
    flagged_df = latest_per_run.withColumn(
        "starts", (row_number().over(order_window) == 1) | ~is_unchanged
    )
    return flagged_df.filter("starts").select(
        "order_id",
        row_number().over(order_window).alias("version_number"),
        "order_status",
        col(INGESTED_AT).alias("known_from"),
        lead(INGESTED_AT).over(order_window).alias("known_to"),
    )


@dataclass(frozen=True)
class LineTotals:
    """Order item totals per layer, used to reconcile a lakehouse before and after a load."""

    bronze_item_rows: int
    silver_item_rows: int
    fact_rows: int
    order_count: int
    revenue: float

    @classmethod
    def measure(cls, lake: Lakehouse) -> "LineTotals":
        fact_df = lake.warehouse.read("fct_order_items")
        fact_totals = fact_df.agg(
            *measure_columns("order_item_count", "order_count", "revenue")
        ).first()
        return cls(
            bronze_item_rows=lake.bronze.table("order_items").count(),
            silver_item_rows=lake.warehouse["silver_order_items"].count(),
            fact_rows=fact_totals.order_item_count,
            order_count=fact_totals.order_count,
            revenue=fact_totals.revenue or 0.0,
        )

    def reconciles_with(self, other: "LineTotals") -> bool:
        """Return whether the silver and gold totals match `other`, ignoring bronze row counts."""
        aligned = replace(
            other, bronze_item_rows=self.bronze_item_rows, revenue=self.revenue
        )
        return aligned == self and math.isclose(self.revenue, other.revenue)
