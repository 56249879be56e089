from datetime import datetime
from pathlib import Path

from cartlake.models.warehouse import Derived
from cartlake.quality import sql
from cartlake.quality.checks import InRange, NotNull, RowCountBetween
from cartlake.quality.contracts import table_contracts
from cartlake.quality.declarations import load_checks, save_checks
from cartlake.quality.profile import calibrate_bounds
from cartlake.quality.queries import verify_check_files
from cartlake.quality.runner import run_checks
from cartlake.quality.suite import ORDER_RULES, build_checks
from tests.shop import make_bronze, make_item, make_order
from tests.support import connect_duckdb, values


def test_all_check_types_round_trip(folder):
    as_of = datetime(2018, 7, 3)
    save_checks(folder, [*build_checks(), *table_contracts(), *ORDER_RULES])
    loaded = load_checks(folder, as_of)
    assert len(loaded) == 70
    assert set(loaded) == {*build_checks(as_of), *table_contracts(as_of), *ORDER_RULES}


def test_invalid_declarations_fail_without_blocking_valid_checks(spark, folder):
    tables = Derived(spark, make_bronze(spark, orders=[make_order()]))
    assert not run_checks(tables, load_checks(folder)).passed
    save_checks(
        folder, [NotNull("silver_orders", "order_id"), NotNull("dim_planet", "name")]
    )
    Path(folder.path, "broken.json").write_text("{")
    Path(folder.path, "odd.json").write_text(
        '{"table": "dim_date", "checks": [{"kind": "?"}]}'
    )
    outcomes = run_checks(tables, load_checks(folder)).outcomes
    assert [outcome.passed for outcome in outcomes] == [False, False, False, True]


def test_calibrated_bounds_include_25_percent_margin(spark):
    items = [
        make_item(price="-4", freight="?"),
        make_item(line="2", price="8", freight=None),
    ]
    table = "silver_order_items"
    checks = [
        InRange(table, "price", high=1),
        InRange(table, "price", where="is_quarantined = 0"),
        InRange(table, "freight_value", low=0),
        RowCountBetween(table, low=0, high=0),
    ]
    calibrated_checks = calibrate_bounds(
        Derived(spark, make_bronze(spark, order_items=items)), checks
    )
    bounds = [(check.low, check.high) for check in calibrated_checks]
    assert bounds == [(-5, 10), (6, 10), (None, None), (1.5, 2.5)]


def test_standard_check_files_match_built_in_check_results(spark, odd_sample):
    results_df = verify_check_files(spark, odd_sample)
    assert results_df.select(*results_df.columns[:4]).distinct().count() == 134
    columns = ("table_name", "column_name", "check_name", "passed")
    suite_df = results_df.filter(
        "check_set = 'standard' AND check_name NOT IN ('table_size', 'freshness')"
    )
    with connect_duckdb(odd_sample) as connection:
        expected = connection.sql(
            f"SELECT {', '.join(columns)} FROM ({sql.QUALITY_SUITE})"
        )
        assert values(suite_df, *columns) == sorted(expected.fetchall())
