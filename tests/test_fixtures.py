from datetime import datetime

from cartlake.fixtures.gate import FIXTURE_ORIGIN, export_fixtures
from cartlake.fixtures.slicing import extract_slice, row_counts, sample_orders
from cartlake.schemas import SOURCES
from cartlake.session import create_local_dataframe
from cartlake.sources.bronze import Bronze
from tests.shop import (
    make_bronze,
    make_customer,
    make_valid_dataset,
    make_item,
    make_order,
    make_geolocation,
    make_product,
    run,
)
from tests.support import values


def test_samples_are_nested_and_exclude_orders_without_customers(spark):
    orders = [
        *(make_order(f"o{n}") for n in range(30)),
        make_order("o0"),
        make_order("alone", "nobody"),
    ]
    bronze = make_bronze(spark, orders=orders, customers=[make_customer()])
    small_sample, medium_sample, full_sample = (
        values(sample_orders(bronze, n), "order_id") for n in (5, 15, 100)
    )
    assert set(small_sample) < set(medium_sample) < set(full_sample)
    assert len(full_sample) == 30 and "alone" not in full_sample
    assert values(sample_orders(bronze, 5, salt="another"), "order_id") != small_sample


def test_slice_contains_only_rows_related_to_selected_orders(spark):
    dataset = make_valid_dataset()
    dataset["order_items"].append(make_item(line="3", product_id="p2", seller_id=None))
    dataset["products"].append(make_product("p2"))
    dataset["geolocation"] += [
        make_geolocation(lat="-1", **run(2)),
        make_geolocation("99999"),
    ]
    bronze_slice = extract_slice(
        make_bronze(spark, **dataset),
        create_local_dataframe(spark, [("o1",)], "order_id STRING"),
    )
    expected = dict.fromkeys(SOURCES, 1) | {"order_items": 2, "geolocation": 2}
    assert dict(row_counts(bronze_slice).collect()) == expected
    assert "-1" in values(bronze_slice.read("geolocation"), "geolocation_lat")


def test_export_writes_nothing_on_dry_run_or_orphaned_rows(spark, folder):
    valid_bronze = make_bronze(spark, **make_valid_dataset())
    assert not export_fixtures(valid_bronze, folder, dry_run=True).written
    export = export_fixtures(
        make_bronze(spark, **make_valid_dataset() | {"sellers": []}), folder
    )
    assert (export.written, export.orphans) == (False, {"order_items.seller_id": 3})
    assert folder.names() == []


def test_export_can_override_ingestion_metadata(spark, folder):
    valid_bronze = make_bronze(spark, **make_valid_dataset())
    assert export_fixtures(
        valid_bronze, folder, restamp_at=datetime(2020, 1, 2)
    ).written
    orders_df = Bronze.in_fixture(spark, folder.path).read("orders")
    ingestion_metadata = values(orders_df, "_ingested_at", "_batch_id")
    assert (
        ingestion_metadata == [("2020-01-02T00:00:00.000000+00:00", FIXTURE_ORIGIN)] * 2
    )
