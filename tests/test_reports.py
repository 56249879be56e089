"""Tests for reports and audits using small synthetic datasets and hand-calculated results."""

from datetime import date, datetime

import pytest

from cartlake.audits import loads, restatement
from cartlake.fixtures.slicing import slice_profile
from cartlake.models.silver import SILVER_MODELS
from cartlake.models.warehouse import (
    DAILY_SALES,
    FACT,
    ITEMS,
    ORDERS,
    Derived,
    TableReaderWithBronze,
)
from cartlake.quality.profile import reconcile_fact_row_count
from cartlake.reports.catalog import REPORTS
from cartlake.session import create_local_dataframe
from tests.shop import (
    make_bronze,
    make_customer,
    frame,
    make_item,
    make_order,
    make_payment,
    make_geolocation,
    make_product,
    make_review,
    run,
    make_seller,
    version,
)
from tests.support import values

JANUARY, FEBRUARY, APRIL, JUNE = (date(2018, month, 1) for month in (1, 2, 4, 6))


def make_ingestion_timestamp(run_number: int) -> datetime:
    return datetime(2018, 7, run_number, 3)


@pytest.fixture
def report(spark):
    def run_report(name: str, **rows_by_source) -> list[tuple]:
        bronze = make_bronze(spark, **rows_by_source)
        return values(
            REPORTS[name].rows(TableReaderWithBronze(Derived(spark, bronze), bronze))
        )

    return run_report


@pytest.fixture
def monthly_sales() -> dict:
    """Orders for Ann (January, April) and Bob (January, February), plus one item with a null date."""
    sales = [
        ("ann", JANUARY, 1),
        ("bob", JANUARY, 2),
        ("bob", FEBRUARY, 4),
        ("ann", APRIL, 8),
    ]
    sales.append(("ann", None, 16))
    return {
        "orders": [
            make_order(f"o{price}", customer_id) for customer_id, _, price in sales
        ],
        "order_items": [
            make_item(f"o{price}", price=str(price), order_date=day)
            for _, day, price in sales
        ],
        "customers": [make_customer("ann", "Ann"), make_customer("bob", "Bob")],
    }


def test_previous_month_revenue_is_null_after_gap(report, monthly_sales):
    assert report("revenue_trend", **monthly_sales) == [
        (JANUARY, 2, 3, None, 3),
        (FEBRUARY, 1, 4, 3, 7),
        (APRIL, 1, 8, None, 15),
    ]


def test_cohort_retention_is_tracked_across_inactive_months(report, monthly_sales):
    assert report("repeat_cohorts", **monthly_sales) == [
        (JANUARY, 0, 2, 2, 3, 1),
        (JANUARY, 1, 1, 1, 4, 0.5),
        (JANUARY, 3, 1, 1, 8, 0.5),
    ]


def test_top_categories_breaks_rounded_revenue_ties_by_code_point(report):
    prices = {**{f"top{n}": str(100 - n) for n in range(9)}, "a": "5.004", "Z": "5.001"}
    items = [
        make_item(line=str(n), price=prices[c], product_id=c)
        for n, c in enumerate(prices)
    ]
    products = [make_product(name, name) for name in prices]
    ranked = report(
        "top_categories", orders=[make_order()], order_items=items, products=products
    )
    assert ranked[0] == (1, "top0", 100, 1, 1) and ranked[9:] == [
        (10, "Z", 5.001, 1, 1)
    ]


def test_freight_share_is_a_ratio_of_sums(report):
    items = [
        make_item(price="1", freight="9"),
        make_item(line="2", price="7", freight="1"),
    ]
    items.append(make_item(line="3", price="0", product_id="unlisted"))
    shares = report(
        "freight_share_by_category",
        orders=[make_order()],
        order_items=items,
        products=[make_product()],
    )
    assert shares == [("livros", 8, 10, 1.25), ("unknown", 0, 2, None)]


def test_payments_reconcile_within_half_cent_tolerance(report):
    payment_by_order = {
        "a": "12.004",
        "b": "12.006",
        "c": "11.994",
        "d": "?",
        "e": "12",
        "stray": "1",
    }
    outcomes = report(
        "payment_reconciliation",
        orders=[make_order(order_id) for order_id in "abcde"],
        order_items=[
            *(make_item(order_id) for order_id in "abcd"),
            make_item("e", price="-1"),
        ],
        order_payments=[
            make_payment(order_id, amount)
            for order_id, amount in payment_by_order.items()
        ],
    )
    assert outcomes == [
        ("a", 12, 12.004, "matched"),
        ("b", 12, 12.006, "overpaid"),
        ("c", 12, 11.994, "underpaid"),
        ("d", 12, None, "no_payment"),
        ("e", None, 12, "no_items"),
    ]


def test_seller_scorecard_counts_each_review_once_per_seller(report):
    items = [
        make_item(shipping_limit_date="2018-06-02"),
        make_item(line="2", shipping_limit_date="2018-06-03"),
        make_item(line="3", seller_id="s2"),
    ]
    scorecards = report(
        "seller_scorecard",
        orders=[make_order(order_delivered_carrier_date="2018-06-03")],
        order_items=items,
        order_reviews=[
            make_review(score="5"),
            make_review("r2", score="2"),
            make_review("r3", score="9"),
        ],
        sellers=[make_seller(seller_state="rj")],
    )
    assert scorecards == [
        ("s1", "RJ", 1, 2, 20, 1, 2, 3.5),
        ("s2", None, 1, 1, 10, 0, 2, 3.5),
    ]


def test_late_delivery_is_determined_by_calendar_date(report):
    delivery_times = [
        "05-31 10:00:00",
        "06-02 10:00:00",
        "06-03 22:00:00",
        "06-04 10:00:00",
    ]
    orders = [
        make_order(
            delivered_at,
            order_delivered_customer_date=f"2018-{delivered_at}",
            order_estimated_delivery_date="2018-06-03",
        )
        for delivered_at in [*delivery_times, "06-10 22:00:00"]
    ]
    assert report("delivery_performance", orders=orders) == [
        (JUNE, "unknown", 4, 2, 4, 2.75)
    ]


def test_three_degrees_along_equator_fall_into_second_distance_band(report):
    points = [make_geolocation("02000", "0", lng) for lng in ("2", "4", "999")] + [
        make_geolocation("01000", "0", "0")
    ]
    bands = report(
        "freight_by_distance",
        orders=[make_order()],
        order_items=[
            make_item(),
            make_item(line="2", freight="5", seller_id="unknown"),
        ],
        customers=[make_customer()],
        sellers=[make_seller()],
        geolocation=points,
    )
    assert bands == [(-1, 1, 10, 5, 0.5), (250, 1, 10, 2, 0.2)]


def test_batch_inventory_joins_manifest_and_bronze(spark):
    orders = [
        make_order(),
        make_order(),
        make_order(_batch_id="2018-02-30"),
        make_order(_batch_id="2018-07-01"),
    ]
    manifest_df = create_local_dataframe(
        spark, [(JUNE,), (date(2018, 6, 30),)], "batch_date DATE"
    )
    bronze = make_bronze(spark, orders=orders, order_items=[make_item()])
    assert values(loads.batch_inventory(bronze, manifest_df, date(2018, 6, 30))) == [
        (JUNE, 1, None, True, "backfill", 2, 3),
        (date(2018, 6, 30), 2, 29, True, "backfill", 0, 0),
        (date(2018, 7, 1), 3, 1, False, "replay", 1, 1),
    ]


def test_load_audits_report_reloaded_batches_and_lifecycle_watermark_losses(spark):
    future_ts = datetime(2019, 1, 1)
    later_rows = [
        make_order(**version(5)),
        make_order(updated_at=None),
        make_order(updated_at=future_ts, _batch_id="x"),
    ]
    bronze = make_bronze(
        spark, orders=[make_order(**version(5)), *(row | run(3) for row in later_rows)]
    )
    assert values(loads.run_history(bronze)) == [
        ("orders", make_ingestion_timestamp(1), 1, 1, 1, 0, datetime(2018, 6, 5), None),
        ("orders", make_ingestion_timestamp(3), 3, 4, 2, 1, future_ts, 48),
    ]
    assert values(loads.lifecycle_watermark_losses(bronze)) == [
        ("orders", make_ingestion_timestamp(1), 1, None, 0, 0),
        ("orders", make_ingestion_timestamp(3), 3, datetime(2018, 6, 5), 2, 1),
    ]


def test_late_arriving_rows_restate_sales_for_their_order_date(spark):
    late_metadata = version(2) | run(9)
    bronze = make_bronze(
        spark,
        orders=[make_order(), make_order(status="canceled", **late_metadata)],
        order_items=[
            make_item(),
            make_item(line="2", price="5", order_date=APRIL, **late_metadata),
        ],
    )
    before_df, after_df = (
        Derived(spark, bronze.as_of(cutoff)).read(DAILY_SALES)
        for cutoff in (make_ingestion_timestamp(2), None)
    )
    assert values(restatement.compare_closed_days(before_df, after_df, JUNE)) == [
        (APRIL, 0, 1, 0, 5, 0, 1),
        (JUNE, 1, 1, 10, 10, 0, 1),
    ]


def test_status_history_opens_new_interval_when_status_recurs(spark):
    statuses = enumerate(["shipped", " Shipped", None, None, "shipped"], start=1)
    raw_df = frame(
        spark, "orders", [make_order(status=status, **run(n)) for n, status in statuses]
    )
    assert values(
        restatement.status_history(SILVER_MODELS[ORDERS].versions(raw_df))
    ) == [
        ("o1", 1, "shipped", make_ingestion_timestamp(1), make_ingestion_timestamp(3)),
        ("o1", 2, None, make_ingestion_timestamp(3), make_ingestion_timestamp(5)),
        ("o1", 3, "shipped", make_ingestion_timestamp(5), None),
    ]


def test_fact_row_count_reconciliation_accounts_for_all_unflagged_items(spark):
    items = [
        make_item(),
        make_item(line="2", price="-1"),
        make_item("stray", price="?"),
        make_item("stray", "2"),
    ]
    tables = Derived(
        spark, make_bronze(spark, orders=[make_order()], order_items=items)
    )
    assert values(
        reconcile_fact_row_count(*map(tables.read, (ITEMS, ORDERS, FACT)))
    ) == [(1, 3, 1, 1, False)]


def test_slice_profile_counts_raw_values(spark):
    bronze = make_bronze(
        spark,
        orders=[
            make_order(),
            make_order(status="Delivered", **run(4)),
            make_order(status=None),
        ],
        customers=[make_customer(), make_customer(state="sp")],
        order_reviews=[make_review(score=score) for score in ("1", "1", "9", "?")],
    )
    assert values(slice_profile(bronze)) == [
        (2, 2, 1, 9, 3.6667, make_ingestion_timestamp(1), make_ingestion_timestamp(4))
    ]
