"""Test per-row shuffle bytes for build steps, and that shuffle optimizations preserve results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cartlake.models import gold
from cartlake.models.silver import INGESTION_PRECEDENCE, SILVER_MODELS
from cartlake.models.warehouse import DAILY_SALES, FACT, ITEMS, MODELS, Derived
from cartlake.operators import latest
from cartlake.plans.build import build
from cartlake.plans.refresh import upsert_silver
from cartlake.quality.checks import Unique
from cartlake.quality.runner import findings
from cartlake.session import create_local_dataframe
from cartlake.sources.bronze import Bronze
from cartlake.sources.landing import Landing
from cartlake.storage.files import Folder
from cartlake.storage.keyed import KeyedTable
from cartlake.storage.scratch import materialize
from tests.shop import make_customer, frame, make_item, make_order
from tests.support import (
    get_executed_plan,
    measure_shuffle_bytes,
    values,
    track_shuffle_bytes,
)

NUM_ROWS = 12_000


@pytest.fixture(scope="module")
def bronze(spark) -> Bronze:
    """One item and one customer per order, with synthetic IDs. Every 20th row is duplicated."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    sequence_expr = (
        f"explode(concat(sequence(1, {NUM_ROWS}), sequence(1, {NUM_ROWS}, 20))) AS n"
    )

    def generate_source_df(source: str, row: dict):
        df = frame(session, source, [row]).selectExpr("*", sequence_expr)
        id_cols = {"order_id", "product_id", "seller_id", *gold.BUYER_COLUMNS} & set(
            df.columns
        )
        return materialize(
            df.withColumns({c: expr(f"md5('{c}' || n)") for c in id_cols}).drop("n")
        )

    templates = {
        "order_items": make_item(),
        "orders": make_order(),
        "customers": make_customer(),
    }
    return Bronze(
        {
            source: generate_source_df(source, row) for source, row in templates.items()
        }.get
    )


def test_build_does_not_shuffle_rows_with_unique_keys(spark, lake, bronze, monkeypatch):
    shuffle_bytes = track_shuffle_bytes(monkeypatch, ITEMS)
    build(lake, bronze, tables=[ITEMS])
    assert values(lake.warehouse.read(ITEMS)) == values(
        Derived(spark, bronze).read(ITEMS)
    )
    assert 0 < sum(shuffle_bytes) / NUM_ROWS < 30


@pytest.mark.parametrize("words", [1, 8, 2**20])
def test_deduplication_result_is_independent_of_filter_size(spark, monkeypatch, words):
    monkeypatch.setattr(latest, "FILTER_WORDS", words)
    key_exprs = "nullif(id % 450, 7) AS a", "nullif(id % 2, 1) AS b"
    df = spark.range(0, 600, 1, 3).selectExpr(
        *key_exprs, "nullif(id % 4, 0) AS v", "id % 9 AS tie"
    )
    df = df.union(df.filter("a % 50 = 0"))
    latest_df = latest.latest_by_key_sparse_duplicates(df, ["a", "b"], ["v"])
    assert values(latest_df) == values(latest.latest_by_key(df, ["a", "b"], ["v"]))


def test_upsert_matches_replaced_rows_on_packed_keys(spark, folder, monkeypatch):
    table = KeyedTable(folder, "key")
    shuffle_bytes = track_shuffle_bytes(monkeypatch, "_replaced/mask")
    for version in (1, 2):
        table.upsert(
            spark.range(0, NUM_ROWS, 1, 1).selectExpr(
                "md5(string(id)) key", f"{version} v"
            )
        )
    assert values(table.read().groupBy("v").count()) == [(2, NUM_ROWS)]
    assert 0 < sum(shuffle_bytes) / NUM_ROWS < 64


def test_uniqueness_check_shuffles_less_than_id_length_per_row(lake, bronze):
    lake.warehouse[ITEMS].overwrite(bronze.read("order_items"))
    findings_df = findings(lake.warehouse, [Unique(ITEMS, "order_id")])
    assert values(findings_df, "key_count", "repeated_keys") == [
        (NUM_ROWS, NUM_ROWS // 20)
    ]
    assert 0 < measure_shuffle_bytes(findings_df) / NUM_ROWS < 32


def test_fact_join_uses_packed_ids(bronze):
    models = (SILVER_MODELS[name] for name in MODELS[FACT].inputs)
    fact_df = gold.fct_order_items(
        *(
            materialize(model.current(bronze.read(model.source), bronze))
            for model in models
        )
    )
    buyers_df = bronze.read("customers").select(*gold.BUYER_COLUMNS).distinct()
    assert values(fact_df, *gold.BUYER_COLUMNS) == values(buyers_df)
    assert 0 < measure_shuffle_bytes(fact_df) / NUM_ROWS < 280


def test_daily_sales_counts_use_packed_ids(lake, bronze):
    build(lake, bronze, tables=[FACT])
    daily_sales_df = MODELS[DAILY_SALES].rows(lake.warehouse)
    assert values(daily_sales_df, "order_count", "customer_count") == [
        (NUM_ROWS, NUM_ROWS)
    ]
    assert 0 < measure_shuffle_bytes(daily_sales_df) / NUM_ROWS < 64


def test_landing_write_shuffles_packed_ids(folder, bronze, monkeypatch):
    feed = Landing(folder).feed("order_items")
    shuffle_bytes = track_shuffle_bytes(monkeypatch, "landing")
    df = bronze.read("order_items").drop("_ingested_at", "_source_file", "_batch_id")
    feed.write(df.selectExpr("*", "DATE '2018-07-01' AS batch"))
    assert values(feed.read(feed.folders()), *df.columns) == values(df)
    assert 0 < sum(shuffle_bytes) / NUM_ROWS < 80


def test_silver_upsert_does_not_shuffle_rows_without_key_conflicts(
    lake, bronze, monkeypatch
):
    raw_df = bronze.read("order_items")
    upsert_silver(
        lake.warehouse,
        ITEMS,
        raw_df.filter("order_id < '1'"),
        bronze,
        INGESTION_PRECEDENCE,
    )
    existing_count = lake.warehouse[ITEMS].count()
    shuffle_bytes = track_shuffle_bytes(monkeypatch, ITEMS)
    assert (
        upsert_silver(lake.warehouse, ITEMS, raw_df, bronze, INGESTION_PRECEDENCE)
        == NUM_ROWS - existing_count
    )
    assert 0 < shuffle_bytes[0] / NUM_ROWS < 50


def test_uniqueness_check_does_not_shuffle_values_of_unreferenced_key(lake, bronze):
    lake.warehouse[ITEMS].overwrite(bronze.read("order_items"))
    findings_df = findings(lake.warehouse, [Unique(ITEMS, "order_id")])
    counts = values(findings_df, "key_count", "repeated_keys", "repeated_rows")
    assert counts == [(NUM_ROWS, NUM_ROWS // 20, NUM_ROWS // 10)]
    assert 0 < measure_shuffle_bytes(findings_df) / NUM_ROWS < 14


def test_hash_collisions_are_not_reported_as_duplicates(spark, lake):
    keys_df = spark.range(300_000).selectExpr(
        "nullif(md5(string(id)), md5('0')) AS order_id"
    )
    assert keys_df.groupBy(F.hash("order_id")).count().filter("count > 1").count() > 0
    lake.warehouse[ITEMS].overwrite(keys_df)
    findings_df = findings(lake.warehouse, [Unique(ITEMS, "order_id")])
    assert values(findings_df, "key_count", "repeated_keys", "passed") == [
        (299_999, 0, True)
    ]


def test_dim_customer_does_not_shuffle_single_record_customers(
    spark, lake, bronze, monkeypatch
):
    unique_id = expr("if(customer_id < '1', left(customer_id, 2), customer_unique_id)")
    customers_df = bronze.read("customers").withColumns(
        {
            "customer_unique_id": unique_id,
            "customer_city": expr("right(customer_id, 3)"),
        }
    )
    source = Bronze({"customers": customers_df}.get)
    shuffle_bytes = track_shuffle_bytes(monkeypatch, "dim_customer")
    build(lake, source, tables=["dim_customer"])
    stored_df, derived_df = (
        t.read("dim_customer") for t in (lake.warehouse, Derived(spark, source))
    )
    assert stored_df.dtypes == derived_df.dtypes and values(stored_df) == values(
        derived_df
    )
    assert 0 < sum(shuffle_bytes) / NUM_ROWS < 20


def _make_keyed_df(spark, num_rows: int, version: int):
    return spark.range(0, num_rows, 1, 2).selectExpr(
        "md5(string(id)) key", f"{version} v"
    )


@pytest.fixture
def long_table(bronze, tmp_path) -> KeyedTable:
    """A table with `20 * NUM_ROWS` keys, in a session with automatic broadcast joins disabled."""
    session = bronze.read("orders").sparkSession
    table = KeyedTable(Folder(session, str(tmp_path / "table")), "key")
    table.overwrite(_make_keyed_df(session, 20 * NUM_ROWS, 1))
    return table


def test_lookup_shuffle_scales_with_lookup_keys_not_table_size(long_table, monkeypatch):
    session = long_table.folder.spark
    shuffle_bytes = track_shuffle_bytes(monkeypatch, "_work")
    candidates_df = long_table.candidates(
        _make_keyed_df(session, NUM_ROWS, 1), "key", long_table.folder / "_work"
    )
    assert values(candidates_df) == values(_make_keyed_df(session, NUM_ROWS, 1))
    assert 0 < sum(shuffle_bytes) / NUM_ROWS < 100


def test_upsert_shuffle_scales_with_changed_rows_not_table_size(
    long_table, monkeypatch
):
    session = long_table.folder.spark
    shuffle_bytes = track_shuffle_bytes(monkeypatch, "_replaced/mask")
    long_table.upsert(_make_keyed_df(session, NUM_ROWS, 2))
    long_table.upsert(_make_keyed_df(session, NUM_ROWS // 2, 3))
    counts = values(long_table.read().groupBy("v").count())
    assert counts == [(1, 19 * NUM_ROWS), (2, NUM_ROWS // 2), (3, NUM_ROWS // 2)]
    assert len(shuffle_bytes) == 2 and 0 < max(shuffle_bytes) / NUM_ROWS < 100


def test_fact_join_inputs_exclude_order_item_key(lake, bronze):
    build(lake, bronze, tables=list(MODELS[FACT].inputs))
    items_df = MODELS[FACT].to_store(lake.warehouse).select(*gold.LINE_COLUMNS)
    assert values(items_df) == values(lake.warehouse.read(ITEMS, *gold.LINE_COLUMNS))
    _, join, join_subplan = get_executed_plan(items_df).partition("Join")
    assert join and "order_item_key" not in join_subplan
