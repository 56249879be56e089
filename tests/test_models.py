"""Tests for silver and gold transformation rules on small datasets."""

from datetime import date

import pytest

from cartlake.models.staging import register_staging_views
from cartlake.models.warehouse import (
    DAILY_SALES,
    FACT,
    ITEMS,
    ORDERS,
    QUARANTINE,
    Derived,
)
from cartlake.quality.contracts import GOLD_SCHEMAS
from tests.shop import (
    make_bronze,
    make_customer,
    make_item,
    make_order,
    make_product,
    run,
    make_translation,
    version,
)
from tests.support import values


@pytest.fixture
def derive(spark):
    return lambda **rows_by_source: Derived(spark, make_bronze(spark, **rows_by_source))


def test_staging_keeps_all_rows_and_renames_misspelled_columns(spark):
    rows = [
        make_product(product_name_lenght="40.0"),
        make_product(None, product_name_lenght="?"),
    ]
    register_staging_views(make_bronze(spark, products=rows), ["products"])
    assert values(spark.table("stg_products"), "product_name_length") == [None, 40]


def test_deduplication_keeps_latest_version_and_breaks_ties_by_ingestion_time(derive):
    rows = [
        make_order("by version", status=" Shipped ", **version(9), **run(1)),
        make_order("by version", status="created", **version(1), **run(2)),
        make_order("by version", status="undated", updated_at=None, **run(3)),
        make_order("by arrival", status="shipped", **run(1)),
        make_order("by arrival", status="CANCELED", **run(2)),
        make_order(None),
    ]
    latest_rows = values(derive(orders=rows).read(ORDERS), "order_id", "order_status")
    assert latest_rows == [("by arrival", "canceled"), ("by version", "shipped")]


def test_update_with_null_product_id_does_not_replace_order_item(derive):
    rows = [
        make_item(line="2.0"),
        make_item(line="2", price="99", product_id=None, **version(9)),
    ]
    items_df = derive(order_items=rows).read(ITEMS)
    assert values(items_df, "order_item_key", "price") == [("o1-2", 10)]


def test_items_of_known_orders_are_routed_to_fact_or_quarantine(derive):
    items = [
        make_item(line="1", price="0", freight="0"),
        make_item(line="2", price="-1"),
        make_item(line="3", freight="?"),
        make_item("unknown order"),
    ]
    tables = derive(order_items=items, orders=[make_order()])
    assert values(tables.read(FACT), "order_item_key", "customer_sk") == [
        ("o1-1", None)
    ]
    assert values(tables.read(QUARANTINE), "order_item_id", "is_quarantined") == [
        (2, 1),
        (3, 0),
    ]


def test_dim_customer_uses_address_from_latest_record(derive):
    rows = [
        make_customer("c1", state="rj", **version(5)),
        make_customer("c2", state="mg", **version(5)),
        make_customer("c3", state="sp", **version(1), **run(9)),
    ]
    assert values(derive(customers=rows).read("dim_customer"), "customer_state") == [
        "MG"
    ]


def test_category_translation_falls_back_to_original_name_then_unknown(derive):
    tables = derive(
        products=[
            make_product("p1", "livros"),
            make_product("p2", "Livros"),
            make_product("p3", None),
        ],
        product_category_translation=[
            make_translation(english="tomes"),
            make_translation(**run(2)),
        ],
    )
    assert values(tables.read("dim_product"), "product_category") == [
        "Livros",
        "books",
        "unknown",
    ]


@pytest.mark.parametrize(
    ("order_dates", "keys"),
    [
        ([date(2018, 2, 27), date(2018, 3, 1)], [20180227, 20180228, 20180301]),
        ([date(2018, 12, 31), date(2030, 1, 1)], [20181231, 20190101]),
        ([date(2030, 1, 1)], []),
        ([], []),
    ],
)
def test_dim_date_spans_order_dates_within_bounds(derive, order_dates, keys):
    orders = [make_order(str(day), order_date=day) for day in order_dates]
    assert values(derive(orders=orders).read("dim_date"), "date_key") == keys


def test_daily_sales_counts_distinct_customers_and_keeps_items_with_null_dates(derive):
    tables = derive(
        orders=[make_order("o1", "c1"), make_order("o2", "c2", "canceled")],
        customers=[make_customer("c1", "u1"), make_customer("c2", "u1")],
        order_items=[
            make_item("o1"),
            make_item("o2", price="20"),
            make_item("o1", "2", order_date=None),
        ],
    )
    assert values(tables.read(DAILY_SALES).drop("order_date")) == [
        (None, 1, 1, 10, 2, 12, 10, 1, 0),
        (20180601, 2, 2, 30, 4, 34, 15, 1, 1),
    ]


@pytest.mark.parametrize("name", GOLD_SCHEMAS)
def test_gold_schema_matches_contract(derive, name):
    assert dict(derive().read(name).dtypes) == GOLD_SCHEMAS[name]
