"""Tests for keyed tables with too many changed keys to broadcast."""

import random
from datetime import datetime
from pathlib import Path

import pytest

from cartlake.audits.restatement import drift_report
from cartlake.models.warehouse import DAILY_SALES, FACT, Derived, with_upstream
from cartlake.plans.history import run_builds_as_of
from cartlake.plans.refresh import EXACT_POLICY
from cartlake.session import create_local_dataframe
from cartlake.storage import keyed
from cartlake.storage.files import Folder
from cartlake.storage.keyed import KeyedTable
from tests.odd_data import make_edge_case_rows
from tests.shop import make_bronze, frame, make_order, run
from tests.support import get_executed_plan, values


@pytest.fixture
def always_masked(monkeypatch):
    """Force small upserts to use the masking path intended for large change sets."""
    monkeypatch.setattr(keyed, "FEW_KEYS", 0)


def versions(spark, start: int, end: int, version: int):
    return spark.range(start, end, 1, 3).selectExpr(
        "md5(string(id)) AS key", f"{version} AS v"
    )


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory) -> KeyedTable:
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    table = KeyedTable(Folder(session, str(tmp_path_factory.mktemp("large"))), "key")
    for version, key_range in enumerate(
        [(0, 60_000), (45_000, 65_000), (40_000, 52_000)], start=1
    ):
        table.upsert(versions(session, *key_range, version))
    return table


def test_read_avoids_shuffle_and_join_on_changed_keys(large):
    assert values(large.read().groupBy("v").count()) == [
        (1, 40_000),
        (2, 13_000),
        (3, 12_000),
    ]
    plan = get_executed_plan(large.read().select("v"))
    assert "Exchange hashpartitioning" not in plan and "key#" not in plan


def test_upserts_match_dict_semantics_as_changes_accumulate(spark, folder, monkeypatch):
    def to_dataframe(rows: dict):
        return create_local_dataframe(
            spark, rows.items(), "key INT, value INT"
        ).coalesce(2)

    monkeypatch.setattr(keyed, "FEW_KEYS", 70)
    rng = random.Random(7)
    keys = [*range(300), *[None] * 9]
    expected = dict.fromkeys(keys[40:], 0)
    KeyedTable(folder, "key").overwrite(to_dataframe(expected))
    for step, size in enumerate([40, 40, 250, 5], start=1):
        upserts = dict.fromkeys(rng.sample(keys, size), step)
        deletes = {key: None for key in rng.sample(keys, 20) if key not in upserts}
        table = KeyedTable(folder, "key", nullable_key=True)
        assert table.upsert(to_dataframe(upserts), to_dataframe(deletes)) == len(
            upserts | deletes
        )
        assert table.snapshot().masked == (step > 1)
        previous_rows = [
            (key, expected[key]) for key in upserts | deletes if key in expected
        ]
        changed_rows = values(table.changed_since(step))
        assert sorted(changed_rows, key=str) == sorted(
            [*previous_rows, *upserts.items()], key=str
        )
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        assert sorted(values(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    table.compact()
    assert dict(table.read().collect()) == expected


def test_carried_over_changes_keep_ingestion_time_and_gain_new_columns(
    spark, folder, always_masked
):
    table = KeyedTable(folder, "order_id")
    table.upsert(frame(spark, "orders", [make_order("a", **run(1))]))
    table.upsert(frame(spark, "orders", [make_order("b", **run(9))]))
    table.upsert(
        frame(spark, "orders", [make_order("a", **run(2))]).selectExpr(
            "*", "1 AS added"
        )
    )
    assert table.watermark() == datetime(2018, 7, 9, 3)
    assert values(table.read(), "order_id", "added") == [("a", 1), ("b", None)]
    table.upsert(frame(spark, "orders", [make_order("b", **run(3))]))
    assert table.watermark() == datetime(2018, 7, 3, 3)
    assert table.stored_columns() == dict(table.read().dtypes)


def test_large_key_lookup_does_not_shuffle_table(large, tmp_path):
    session = large.folder.spark
    lookup_df = versions(session, 35_000, 55_000, 0)
    candidates_df = large.candidates(lookup_df, "key", Folder(session, str(tmp_path)))
    assert values(candidates_df.groupBy("v").count()) == [
        (1, 5_000),
        (2, 3_000),
        (3, 12_000),
    ]
    assert "Exchange hashpartitioning" not in get_executed_plan(candidates_df)


def test_stored_id_uses_fewer_bytes_than_its_string_length(large):
    base = large.snapshot(1)
    files = Path(large.folder.path, base.folder).glob("*.parquet")
    assert sum(file.stat().st_size for file in files) < 24 * base.rows


def test_incremental_fact_build_with_masks_matches_full_rebuild(
    spark, lake, always_masked
):
    sources = ("orders", "order_items", "customers")
    bronze = make_bronze(
        spark, **{source: make_edge_case_rows(source, 60) for source in sources}
    )
    list(run_builds_as_of(lake, bronze, tables=[DAILY_SALES], policy=EXACT_POLICY))
    assert lake.warehouse[FACT].snapshot().masked
    drift_df = drift_report(
        lake.warehouse, Derived(spark, bronze), with_upstream([DAILY_SALES])
    )
    assert values(drift_df) == []


def test_changed_since_includes_replaced_rows_without_shuffle(large):
    since_v2_df = large.changed_since(2)
    assert values(since_v2_df.groupBy("v").count()) == [
        (1, 5_000),
        (2, 7_000),
        (3, 12_000),
    ]
    assert "Exchange hashpartitioning" not in get_executed_plan(since_v2_df)
    since_v1_counts_df = large.changed_since(1).groupBy("v").count()
    assert values(since_v1_counts_df) == [(1, 20_000), (2, 13_000), (3, 12_000)]
