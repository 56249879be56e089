"""Jobs exposed as standalone queries. Each reads a data directory and runs in scratch folders.

Incremental queries run three builds, one per cutoff in `cartlake.plans.history.BUILD_CUTOFFS`.
"""

from pyspark.sql import DataFrame, SparkSession

from cartlake.audits.restatement import table_totals
from cartlake.lakehouse import Lakehouse
from cartlake.models.silver import VERSION_PRECEDENCE
from cartlake.models.staging import register_staging_views
from cartlake.models.warehouse import (
    DAILY_SALES,
    FACT,
    ITEMS,
    QUARANTINE,
    TABLE_NAMES,
    get_layer,
)
from cartlake.operators.stacking import union_with_label
from cartlake.plans.build import build
from cartlake.plans.history import (
    BACKFILL_CUTOFF,
    run_builds_as_of,
    build_full_warehouse,
    build_incremental_warehouse,
)
from cartlake.plans.patches import date_predicate, get_affected_dates
from cartlake.plans.refresh import EXACT_POLICY, RefreshPolicy
from cartlake.quality.suite import CHECKED_AT, build_checks
from cartlake.session import run_in_parallel_by_item, create_local_dataframe
from cartlake.sources.bronze import Bronze

# Selective rebuilds of a stale warehouse, as one (tables, full rebuild flag) pair per build call.
SELECTIVE_REBUILDS = (
    ([DAILY_SALES], True),
    ([ITEMS], False),
    ([FACT], False),
    (["silver_orders", "dim_date", FACT, DAILY_SALES], True),
)


def warehouse_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all fourteen tables and return each table's row count and latest update timestamp."""
    register_staging_views(Bronze.in_folder(spark, data_dir))
    totals = table_totals(build_full_warehouse(spark, data_dir))
    return create_local_dataframe(
        spark,
        [
            (name, get_layer(name), t.row_count, t.last_updated_at)
            for name, t in totals.items()
        ],
        "table_name STRING, layer STRING, row_count BIGINT, last_updated_at TIMESTAMP_NTZ",
    )


def build_selected_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all table totals after each of `SELECTIVE_REBUILDS`, which write only selected tables."""
    lake = Lakehouse.scratch(spark)
    bronze = Bronze.in_folder(spark, data_dir)
    rows = []
    build(lake, bronze.as_of(BACKFILL_CUTOFF), full=True)
    for call_number, (tables, full) in enumerate(SELECTIVE_REBUILDS, start=1):
        build(
            lake,
            bronze,
            full=full,
            tables=tables,
            alone=True,
            checks=build_checks(CHECKED_AT),
        )
        totals = table_totals(lake.warehouse)
        rows += [
            (call_number, name, name in tables, *stats)
            for name, stats in totals.items()
        ]
    schema = """
        call_number INT, table_name STRING, built BOOLEAN, row_count BIGINT,
        last_updated_at TIMESTAMP_NTZ, revenue DOUBLE
    """
    return create_local_dataframe(spark, rows, schema)


def warehouse_incremental_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of upserted keys and the resulting row count for each build and table."""
    lake, rows = Lakehouse.scratch(spark), []
    for build_number, result in enumerate(
        run_builds_as_of(lake, Bronze.in_folder(spark, data_dir)), start=1
    ):
        counts = run_in_parallel_by_item(
            spark, lambda name: lake.warehouse[name].count(), TABLE_NAMES
        )
        rows += [
            (build_number, name, result.upserted[name], count)
            for name, count in counts.items()
        ]
    return create_local_dataframe(
        spark,
        rows,
        "build_number INT, table_name STRING, rows_upserted BIGINT, row_count BIGINT",
    )


def warehouse_gated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build with a data quality gate and report which tables passed, failed or were skipped."""
    lake = Lakehouse.scratch(spark)
    bronze = Bronze.in_folder(spark, data_dir)
    result = build(lake, bronze, full=True, checks=build_checks(CHECKED_AT), gate=True)
    rows = []
    for name in TABLE_NAMES:
        table_report = result.report.of_table(name)
        row_count = None if name in result.skipped else lake.warehouse[name].count()
        rows.append(
            (
                name,
                result.status(name),
                row_count,
                len(table_report.outcomes),
                len(table_report.failed),
            )
        )
    schema = """
        table_name STRING, status STRING, row_count BIGINT, checks_run BIGINT, checks_failed BIGINT
    """
    return create_local_dataframe(spark, rows, schema)


def upsert_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert silver orders, where a later load replaces the stored row even with an older version."""
    return build_incremental_warehouse(spark, data_dir, "silver_orders").read(
        "silver_orders"
    )


def upsert_silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert silver order items, where corrections can move rows into or out of quarantine."""
    return build_incremental_warehouse(spark, data_dir, ITEMS, QUARANTINE).read(ITEMS)


def upsert_silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert silver products, each with the category translation as of its latest ingestion."""
    return build_incremental_warehouse(spark, data_dir, "silver_products").read(
        "silver_products"
    )


def upsert_newest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert silver payments so that an older version never replaces a newer one."""
    name = "silver_order_payments"
    policy = RefreshPolicy(precedence=VERSION_PRECEDENCE)
    return build_incremental_warehouse(spark, data_dir, name, policy=policy).read(name)


def upsert_fct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order item fact table from newly ingested order items only."""
    return build_incremental_warehouse(spark, data_dir, FACT).read(FACT)


def upsert_fact_with_parent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order item fact table from changes to order items, orders and customers."""
    policy = RefreshPolicy(follow_parents=True)
    return build_incremental_warehouse(spark, data_dir, FACT, policy=policy).read(FACT)


def upsert_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer dimension, recomputing only the customers affected by each build."""
    name = "dim_customer"
    policy = RefreshPolicy(patch=True)
    return build_incremental_warehouse(spark, data_dir, name, policy=policy).read(name)


def upsert_exact_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily sales incrementally, with no drift from a full rebuild."""
    return build_incremental_warehouse(
        spark, data_dir, DAILY_SALES, policy=EXACT_POLICY
    ).read(DAILY_SALES)


def refresh_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sales rows that each build recomputed, as stored after that build."""
    lake = Lakehouse.scratch(spark)
    bronze = Bronze.in_folder(spark, data_dir)
    warehouse = lake.warehouse
    recomputed_dfs = {}
    fact_version = 0
    builds = run_builds_as_of(
        lake, bronze, tables=[DAILY_SALES], policy=RefreshPolicy(patch=True)
    )
    for build_number, _ in enumerate(builds, start=1):
        dates = get_affected_dates(warehouse, since=fact_version)
        sales_df = warehouse.read(DAILY_SALES)
        recomputed_dfs[build_number] = (
            sales_df if dates is None else sales_df.filter(date_predicate(dates))
        )
        fact_version = warehouse[FACT].snapshot().version
    return union_with_label("build_number", recomputed_dfs)
