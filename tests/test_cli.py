"""End-to-end CLI tests, from a synthetic CSV dump to verified gold tables."""

import csv
from datetime import date

import pytest

from cartlake.cli import main
from cartlake.lakehouse import Lakehouse
from cartlake.models.warehouse import DAILY_SALES, ORDERS
from cartlake.plans.ingest import IngestState
from cartlake.schemas import SOURCES
from tests.shop import append_to_bronze, make_valid_dataset, make_order, write_parquet
from tests.support import values

STAGED_ORDER_PRICES_SQL = (
    "SELECT price FROM fct_order_items JOIN stg_orders USING (order_id)"
)


def cartlake(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def dump(tmp_path_factory):
    """Write the valid dataset as CSV files, with the second order dated after the cutoff."""
    folder = tmp_path_factory.mktemp("dump")
    dataset = make_valid_dataset()
    dataset["orders"][1]["order_purchase_timestamp"] = "2018-07-04 08:00:00"
    for source, rows in dataset.items():
        with open(folder / f"{source}.csv", "w", newline="") as file:
            writer = csv.DictWriter(
                file, SOURCES[source].columns, extrasaction="ignore"
            )
            writer.writeheader()
            writer.writerows(rows)
    return folder


@pytest.fixture(scope="module")
def landing(spark, dump, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landing")
    assert cartlake("land", dump, folder) == 0
    return folder


@pytest.fixture(scope="module")
def replayed(spark, landing, tmp_path_factory) -> Lakehouse:
    root = tmp_path_factory.mktemp("lake")
    assert cartlake("ingest", root, landing, "--backfill") == 0
    assert cartlake("build", root, "--full", "--no-checks") == 0
    assert cartlake("replay", root, landing, "--days", 30) == 0
    return Lakehouse(spark, str(root))


def test_replay_stops_when_no_batches_remain(replayed):
    assert replayed.replay_log.version() == 1
    log_entry = replayed.replay_log.latest()
    assert (log_entry["batch_id"], log_entry["fact_rows"], log_entry["revenue"]) == (
        "2018-07-04",
        3,
        35,
    )


def test_invalid_invocations_exit_with_code_2(lake, landing):
    assert cartlake("ingest", lake.root.path, landing) == 2
    assert cartlake("ingest", lake.root.path, landing, "--once", "--all") == 2
    assert cartlake("report", lake.root.path, "revenue_trend") == 2
    assert not lake.root.exists()


def test_small_warehouse_fails_only_volume_contracts(replayed):
    assert cartlake("verify", replayed.root.path) == 1
    assert cartlake("verify", replayed.root.path, "--exclude-tag", "volume") == 0


@pytest.mark.parametrize("bounds", ["proposed", "measured"])
def test_verify_passes_with_bounds_derived_from_warehouse(replayed, tmp_path, bounds):
    assert cartlake("declare", replayed.root.path, tmp_path, "--bounds", bounds) == 0
    assert (
        cartlake("verify", replayed.root.path, "--checks", tmp_path / "contracts") == 0
    )
    assert cartlake("verify", replayed.root.path, "--checks", tmp_path / "absent") == 1
    assert cartlake("build", replayed.root.path, "--checks", tmp_path / "absent") == 2


def test_reload_appends_without_moving_ingest_cursor(lake, landing):
    assert cartlake("ingest", lake.root.path, landing, "--all") == 0
    assert cartlake("reload", lake.root.path, landing, "orders", "2018-06-01") == 0
    assert cartlake("reload", lake.root.path, landing, "orders", "2018-06-02") == 2
    assert values(lake.bronze.read("orders"), "order_id") == ["o1", "o1", "o2"]
    assert IngestState.load(lake).last_batch_date == date(2018, 7, 4)


@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        (["report", "revenue_by_state"], "revenue", [15, 20]),
        (["sql", STAGED_ORDER_PRICES_SQL], "price", [5, 10, 20]),
        (["drift"], "row_key", []),
        (["runs"], "job", ["build", "build", "ingest", "ingest"]),
    ],
)
def test_out_option_writes_full_result(
    spark, replayed, tmp_path, command, column, expected
):
    name, *args = command
    assert cartlake(name, replayed.root.path, *args, "--out", tmp_path / "result") == 0
    assert values(spark.read.parquet(str(tmp_path / "result")), column) == expected


def test_exported_fixtures_pass_merge_gate(replayed, tmp_path):
    assert (
        cartlake("fixtures", replayed.root.path, tmp_path, "--restamp", "--write") == 0
    )
    assert cartlake("merge-gate", tmp_path) == 0


def test_drill_and_compaction_preserve_warehouse_data(replayed, capsys):
    before = values(replayed.warehouse.read(ORDERS))
    assert cartlake("drill", replayed.root.path) == 0
    assert cartlake("compact", replayed.root.path, "--with-bronze") == 0
    assert values(replayed.warehouse.read(ORDERS)) == before

    capsys.readouterr()
    assert cartlake("superseded", replayed.root.path) == 0
    superseded_folders = [
        line.rpartition("/")[2] for line in capsys.readouterr().out.split()
    ]
    active_folders = [
        part.folder
        for table in replayed.tables()
        for part in table.parts(table.snapshot())
    ]
    assert superseded_folders and set(superseded_folders).isdisjoint(active_folders)


def test_failed_check_exits_with_code_1_and_prints_failing_rows(lake, capsys):
    append_to_bronze(
        lake, orders=[make_order(), make_order("the-odd-one", status="mislaid")]
    )
    assert cartlake("build", lake.root.path, "--select", ORDERS) == 1
    assert cartlake("check", lake.root.path, "--select", ORDERS) == 1
    assert "the-odd-one" in capsys.readouterr().out


def test_control_table_and_streaming_loads_produce_same_bronze_counts(
    lake, landing, tmp_path
):
    assert cartlake("control", lake.root.path) == 0
    assert cartlake("copy", lake.root.path, landing, "--history") == 0
    assert cartlake("copy", lake.root.path, landing, "--drain") == 0
    assert cartlake("stream", tmp_path / "streamed", landing) == 0
    expected = {source: len(rows) for source, rows in make_valid_dataset().items()}
    for lakehouse in (lake, Lakehouse(lake.spark, str(tmp_path / "streamed"))):
        assert {
            source: lakehouse.bronze.table(source).count() for source in SOURCES
        } == expected


def test_follow_builds_valid_warehouse_from_bronze_folder(lake, tmp_path):
    for source, rows in make_valid_dataset().items():
        write_parquet(tmp_path / f"bronze_{source}.parquet", rows)
    assert cartlake("follow", lake.root.path, tmp_path) == 0
    assert cartlake("check", lake.root.path, "--as-of", "2018-07-02") == 0
    assert values(lake.warehouse.read("dim_product"), "product_category") == ["books"]


def test_streams_reload_all_data_after_reset(lake, landing):
    for command in (["stream", landing], ["reset"], ["stream", landing]):
        assert cartlake(command[0], lake.root.path, *command[1:]) == 0
    assert values(lake.bronze.read("orders"), "order_id") == ["o1", "o2"]


def test_cycle_builds_lakehouse_and_reset_clears_it(lake, dump, tmp_path):
    volume_failure_exit_code = 1
    assert (
        cartlake("cycle", lake.root.path, dump, tmp_path / "zone")
        == volume_failure_exit_code
    )
    sales = values(lake.warehouse.read(DAILY_SALES), "order_date", "revenue")
    assert sales == [(date(2018, 6, 1), 15), (date(2018, 7, 4), 20)]

    assert cartlake("reset", lake.root.path) == 0
    assert not any(table.exists() for table in lake.tables())
    assert IngestState.load(lake) == IngestState()
