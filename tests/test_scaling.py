"""Physical plan tests for scalability problems that timing small inputs would not reveal."""

from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from cartlake.audits.restatement import drift_report
from cartlake.models import gold
from cartlake.models.warehouse import (
    DAILY_SALES,
    FACT,
    ORDERS,
    Derived,
    Warehouse,
    TableReaderWithBronze,
)
from cartlake.operators.joins import skew_join
from cartlake.operators.latest import latest_by_key
from cartlake.quality.suite import build_checks
from cartlake.reports.catalog import REPORTS
from cartlake.sources.bronze import Bronze
from cartlake.storage.files import Folder
from cartlake.storage.keyed import KeyedTable
from tests.shop import make_customer, frame, make_item, make_order
from tests.support import get_executed_plan, values

SKEWED_KEY_EXPR = "string(if(id % 3 = 0, 0, id))"


@pytest.fixture
def cluster(spark):
    """Spark session that simulates large inputs by disabling auto-broadcast and lowering AQE skew thresholds."""
    session = spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "32",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
        "maxMetadataStringLength": "2000",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_to_deduplicated_table_splits_skewed_partitions(cluster, how):
    skewed_df = cluster.range(0, 30_000, 1, 8).selectExpr(
        f"{SKEWED_KEY_EXPR} AS key", "md5(string(id)) AS v"
    )
    versions_df = cluster.range(1000).selectExpr("string(id) AS key", "id AS version")
    latest_df = latest_by_key(versions_df, ["key"], ["version"])
    assert "skew=true" in get_executed_plan(skew_join(skewed_df, latest_df, "key", how))


def test_daily_sales_splits_skewed_order_and_customer_partitions(cluster):
    def replicate_row(source: str, row: dict, **column_exprs: str):
        df = frame(cluster, source, [row]).selectExpr(
            "*", "explode(sequence(1, 60000)) AS id"
        )
        overrides = {name: expr(sql) for name, sql in column_exprs.items()}
        return df.repartition(8).withColumns(overrides).drop("id")

    source_dfs = {
        "order_items": replicate_row(
            "order_items",
            make_item(),
            order_id=f"md5({SKEWED_KEY_EXPR})",
            order_item_id="string(id)",
            price="string(id / 7)",
        ),
        "orders": replicate_row(
            "orders",
            make_order(),
            order_id="md5(string(id - 1))",
            customer_id=SKEWED_KEY_EXPR,
        ),
        "customers": replicate_row(
            "customers", make_customer(), customer_id="string(id - 1)"
        ),
    }
    plan = get_executed_plan(Derived(cluster, Bronze(source_dfs.get)).read(DAILY_SALES))
    assert plan.count("skew=true") == 2


def test_dim_customer_partially_aggregates_skewed_key_before_shuffle(cluster):
    other_columns = (
        f"id AS {c}" for c in ("customer_id", *gold.ADDRESS_COLUMNS, "updated_at")
    )
    customers_df = cluster.range(100).selectExpr(
        f"{SKEWED_KEY_EXPR} AS customer_unique_id", *other_columns
    )
    after_shuffle, before_shuffle = get_executed_plan(
        gold.dim_customer(customers_df)
    ).split("Exchange")
    assert "partial_max" in before_shuffle and "Window" not in after_shuffle


def test_keyed_table_with_few_changes_is_not_shuffled(cluster, tmp_path):
    cluster.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    table = KeyedTable(Folder(cluster, str(tmp_path / "table")), "id")
    for version, key_count in enumerate([100_000, 10, 10]):
        table.upsert(cluster.range(key_count).selectExpr("id", f"{version} AS v"))
    matched_df = table.matching(
        cluster.range(8, 12), "id", Folder(cluster, str(tmp_path / "work"))
    )
    assert values(matched_df) == [(8, 2), (9, 2), (10, 0), (11, 0)]
    assert "Exchange hashpartitioning" not in get_executed_plan(matched_df)


def test_watermark_filter_is_pushed_down_to_parquet_scan(cluster, odd_sample):
    incremental_df = Bronze.in_folder(cluster, odd_sample).arrivals(
        "orders", datetime(2018, 9, 1, 3)
    )
    assert "GreaterThanOrEqual(_ingested_at,2018-09-01)" in get_executed_plan(
        incremental_df
    )


def test_silver_read_prunes_unused_columns(cluster, odd_sample):
    plan = get_executed_plan(
        Derived.from_folder(cluster, odd_sample).read(ORDERS, "order_status")
    )
    assert "order_purchase_timestamp" not in plan and "_source_file" not in plan


def test_drift_report_shuffles_each_rebuilt_silver_table_once(
    cluster, odd_sample, tmp_path
):
    def count_shuffles(*table_names: str) -> int:
        report_df = drift_report(stored, rebuilt, table_names)
        plan = report_df._jdf.queryExecution().executedPlan().toString()
        return plan.count("- Exchange hashpartitioning")

    cluster.conf.set("spark.sql.adaptive.enabled", "false")
    stored = Warehouse(Folder(cluster, str(tmp_path)))
    rebuilt = Derived.from_folder(cluster, odd_sample)
    table_names = [*stored.models[FACT].inputs, FACT]
    for name in table_names:
        stored[name].overwrite(rebuilt.read(name).limit(0))
    # Also comparing the fact table's three inputs adds only one shuffle each, on the stored side.
    assert count_shuffles(*table_names) == count_shuffles(FACT) + 3


@pytest.mark.parametrize("name", REPORTS)
def test_reports_require_no_broadcasts_cross_joins_or_python_udfs(
    spark, odd_sample, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = Derived.from_folder(session, odd_sample)
    report_df = REPORTS[name].rows(TableReaderWithBronze(tables, tables.bronze))
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        node for node in ("Broadcast", "Cartesian", "Python", "Arrow") if node in plan
    ]


def test_quality_checks_share_table_scans():
    assert len({check.scan_id for check in build_checks()}) <= 27
