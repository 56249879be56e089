from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from cartlake.audits.restatement import LineTotals, drift_report
from cartlake.lakehouse import Lakehouse
from cartlake.models.silver import VERSION_PRECEDENCE
from cartlake.models.warehouse import (
    DAILY_SALES,
    FACT,
    ITEMS,
    ORDERS,
    QUARANTINE,
    TABLE_NAMES,
    Derived,
)
from cartlake.plans.build import build
from cartlake.plans.history import run_builds_as_of
from cartlake.plans.refresh import ARRIVAL_POLICY, EXACT_POLICY, RefreshPolicy
from cartlake.plans.replay import replay
from cartlake.quality.suite import RANGE_CHECKS, build_checks
from cartlake.sources.landing import Landing
from cartlake.storage.journal import Journal
from tests.odd_data import make_edge_case_rows
from tests.shop import (
    append_to_bronze,
    make_bronze,
    make_customer,
    write_to_landing,
    make_valid_dataset,
    make_item,
    make_order,
    run,
    version,
)
from tests.support import InjectedFailure, reopen_lakehouse, values

CHECKS = build_checks(as_of=datetime(2018, 7, 3))


def test_late_arriving_order_is_upserted_regardless_of_updated_at(lake):
    append_to_bronze(
        lake, orders=[make_order("early", updated_at=datetime(2020, 4, 9))]
    )
    build(lake, tables=[ORDERS])
    append_to_bronze(
        lake, orders=[make_order("late", updated_at=datetime(2017, 1, 1), **run(2))]
    )
    assert build(lake, tables=[ORDERS]).upserted == {ORDERS: 1}
    assert values(lake.warehouse.read(ORDERS), "order_id") == ["early", "late"]


@pytest.mark.parametrize(
    ("policy", "status"),
    [(ARRIVAL_POLICY, "created"), (RefreshPolicy(VERSION_PRECEDENCE), "delivered")],
)
def test_refresh_policy_resolves_out_of_order_updates(lake, policy, status):
    for row in (
        make_order(**version(9)),
        make_order(status="created", **version(1), **run(2)),
    ):
        append_to_bronze(lake, orders=[row])
        build(lake, tables=[ORDERS], policy=policy)
    assert values(lake.warehouse.read(ORDERS), "order_status") == [status]


@pytest.mark.parametrize(
    ("policy", "fact"),
    [
        (ARRIVAL_POLICY, [("o1-1", "delivered", None), ("o1-2", "delivered", None)]),
        (EXACT_POLICY, [("late-1", "shipped", "u1"), ("o1-1", "canceled", "u1")]),
    ],
)
def test_refresh_policy_controls_propagation_of_upstream_changes_to_fact(
    lake, policy, fact
):
    append_to_bronze(
        lake,
        orders=[make_order()],
        order_items=[make_item(), make_item(line="2"), make_item("late")],
    )
    build(lake, tables=[FACT], policy=policy)
    append_to_bronze(
        lake,
        orders=[
            make_order(status="canceled", **run(2)),
            make_order("late", status="shipped", **run(2)),
        ],
        order_items=[make_item(line="2", price="-1", **run(2))],
        customers=[make_customer(**run(2))],
    )
    build(lake, tables=[FACT], policy=policy)
    fact_df = lake.warehouse.read(FACT)
    assert values(fact_df, "order_item_key", "order_status", "customer_sk") == fact


def test_patched_tables_match_full_rebuild(spark, lake):
    sources = ("orders", "order_items", "customers", "products")
    bronze = make_bronze(
        spark, **{source: make_edge_case_rows(source, 60) for source in sources}
    )
    patched_tables = [FACT, DAILY_SALES, QUARANTINE, "dim_customer", "dim_product"]
    list(run_builds_as_of(lake, bronze, tables=patched_tables, policy=EXACT_POLICY))
    snapshots = [lake.warehouse[name].snapshot() for name in patched_tables]
    assert all(1 == snapshot.since < snapshot.version for snapshot in snapshots)
    assert (
        values(drift_report(lake.warehouse, Derived(spark, bronze), patched_tables))
        == []
    )


@pytest.mark.parametrize(
    ("policy", "written"), [(ARRIVAL_POLICY, 49), (RefreshPolicy(patch=True), 2)]
)
def test_refresh_policy_selects_patch_or_full_rewrite(lake, policy, written):
    append_to_bronze(
        lake, customers=[make_customer(f"c{n}", f"u{n}") for n in range(50)]
    )
    build(lake, tables=["dim_customer"])
    append_to_bronze(lake, customers=[make_customer("c0", "u1", **run(2))])
    *_, table_metrics = build(lake, tables=["dim_customer"], policy=policy).run.tables
    assert (table_metrics.rows_written, lake.warehouse["dim_customer"].count()) == (
        written,
        49,
    )


def test_patch_build_without_new_data_writes_only_dim_date(lake):
    append_to_bronze(lake, **make_valid_dataset())
    initial_build = build(lake, checks=CHECKS, gate=True)
    assert initial_build.report.passed and len(initial_build.report.outcomes) == 61
    assert (
        build(reopen_lakehouse(lake), policy=RefreshPolicy(patch=True)).run.rows_written
        == 0
    )
    assert [
        name for name in TABLE_NAMES if lake.warehouse[name].snapshot().version > 1
    ] == ["dim_date"]


def test_isolated_build_reads_stale_inputs_and_checks_only_selected_table(lake):
    append_to_bronze(lake, orders=[make_order()], order_items=[make_item()])
    build(lake, tables=[DAILY_SALES])
    append_to_bronze(lake, order_items=[make_item(line="2", **run(2))])
    result = build(lake, full=True, tables=[FACT], alone=True, checks=CHECKS)
    assert result.upserted == {FACT: 1}
    assert {outcome.check.label for outcome in result.report.outcomes} >= {
        f"row_count({FACT})"
    }
    assert {outcome.check.table for outcome in result.report.outcomes} == {FACT}


def test_later_orders_pass_checks_with_extended_calendar(spark, lake):
    day = date(2024, 3, 1)
    dataset = make_valid_dataset()
    for source in ("orders", "order_items"):
        dataset[source] = [row | {"order_date": day} for row in dataset[source]]
    append_to_bronze(lake, **dataset)
    extended_lake = Lakehouse(
        spark, lake.root.path, calendar=(date(2016, 1, 1), date(2030, 1, 1))
    )
    assert build(extended_lake, checks=CHECKS, gate=True).report.passed
    assert values(lake.warehouse.read("dim_date"), "date_actual") == [day]


def test_resent_order_restates_historical_daily_sales(lake, folder):
    landing = Landing(folder / "zone")
    write_to_landing(
        landing, "2018-06-01", orders=[make_order()], order_items=[make_item()]
    )
    resent_rows = {
        "orders": [make_order(status="canceled", **version(9))],
        "order_items": [make_item(price="7")],
    }
    write_to_landing(landing, "2018-07-09", **resent_rows)
    assert [day.revenue for day in replay(lake, landing, days=2)] == [10, 7]
    sales = values(
        lake.warehouse.read(DAILY_SALES), "order_date", "canceled_item_count"
    )
    assert sales == [(date(2018, 6, 1), 1)]


def test_empty_bronze_builds_empty_tables(lake):
    result = build(lake, checks=CHECKS)
    assert all(
        table.exists() and not table.count() for table in lake.warehouse.tables.values()
    )
    assert {check.name for check in result.report.failed} == {
        "distinct_count",
        "recent",
    }


def test_failed_check_blocks_only_downstream_tables(lake):
    append_to_bronze(
        lake, **make_valid_dataset() | {"customers": [make_customer(state="XX")]}
    )
    result = build(lake, checks=CHECKS, gate=True)
    not_passed = {
        name: result.status(name)
        for name in TABLE_NAMES
        if result.status(name) != "passed"
    }
    skipped = dict.fromkeys(["dim_customer", FACT, DAILY_SALES], "skipped")
    assert not_passed == {"silver_customers": "failed", **skipped}
    assert not any(lake.warehouse[name].exists() for name in skipped)
    logged_runs = values(
        lake.run_log.read(), "succeeded", "contains(details, 'customer_state')"
    )
    assert logged_runs == [(False, True)]


@pytest.mark.parametrize(("gate", "lines_by_day"), [(False, [1, 2, 3]), (True, [1, 1])])
def test_replay_stops_at_invalid_batch_only_with_quality_gate(
    lake, folder, gate, lines_by_day
):
    landing = Landing(folder / "zone")
    for day, price in enumerate(["10", "9000000", "10"], start=1):
        rows = {
            "orders": [make_order(f"o{day}")],
            "order_items": [make_item(f"o{day}", price=price)],
        }
        write_to_landing(landing, f"2018-07-0{day}", **rows)
    daily_results = replay(lake, landing, days=30, checks=RANGE_CHECKS, gate=gate)
    assert [result.fact_rows for result in daily_results] == lines_by_day


def test_next_build_recovers_from_interrupted_write(lake, monkeypatch):
    append_to_bronze(lake, orders=[make_order()], order_items=[make_item()])
    build(lake, tables=[DAILY_SALES])
    append_to_bronze(
        lake,
        orders=[make_order("o2", **run(2))],
        order_items=[make_item("o2", price="5", **run(2))],
    )

    original_add = Journal.add

    def fail_on_orders_commit(journal, record, after=None):
        if "order_approved_at" in str(record):
            raise InjectedFailure
        original_add(journal, record, after)

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Journal, "add", fail_on_orders_commit)
        build(lake, tables=[DAILY_SALES])
    assert values(reopen_lakehouse(lake).warehouse.read(ORDERS), "order_id") == ["o1"]

    build(reopen_lakehouse(lake), tables=[DAILY_SALES])
    assert values(lake.warehouse.read(DAILY_SALES), "order_count", "revenue") == [
        (2, 15)
    ]


def test_duplicate_load_changes_only_bronze(lake):
    totals = []
    for ingested_at in (run(1), run(2)):
        append_to_bronze(
            lake,
            orders=[make_order(**ingested_at)],
            order_items=[make_item(**ingested_at), make_item(line="2", **ingested_at)],
        )
        build(lake, tables=[FACT])
        totals.append(LineTotals.measure(lake))
    assert totals == [LineTotals(2, 2, 2, 1, 20), LineTotals(4, 2, 2, 1, 20)]
    assert totals[0].reconciles_with(totals[1])
    assert not totals[0].reconciles_with(replace(totals[1], revenue=40))


def test_reconciliation_detects_duplicate_data_files(lake):
    append_to_bronze(lake, orders=[make_order()], order_items=[make_item()])
    build(lake, tables=[FACT])
    before = LineTotals.measure(lake)
    for file in lake.warehouse.read(ITEMS).inputFiles():
        path = Path(file.removeprefix("file://"))
        path.with_name(f"stray-{path.name}").write_bytes(path.read_bytes())
    assert not before.reconciles_with(LineTotals.measure(lake))


def test_rejects_unknown_table(lake):
    with pytest.raises(ValueError, match="dim_planet"):
        build(lake, tables=["dim_planet"])
