"""Builders for synthetic shop data. Each returns a valid bronze row by default."""

from collections.abc import Mapping
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cartlake.lakehouse import Lakehouse
from cartlake.schemas import INGESTED_AT, LINEAGE_COLUMNS, REFERENCE_FOLDER, SOURCES
from cartlake.session import create_local_dataframe
from cartlake.sources.bronze import Bronze
from cartlake.sources.landing import Landing

Rows = list[dict]

DAY = date(2018, 6, 1)


def run(day: int) -> dict:
    """Return the ingestion timestamp field for a run on the given day of July 2018."""
    return {INGESTED_AT: f"2018-07-{day:02}T03:00:00.000000+00:00"}


def version(day: int) -> dict:
    return {"updated_at": datetime(2018, 6, day)}


def _make_row(source: str, fields: Mapping) -> dict:
    business_date = {"order_date": DAY} if SOURCES[source].daily else {}
    lineage = {"_source_file": f"{source}.parquet", "_batch_id": DAY.isoformat()}
    row = (
        dict.fromkeys(SOURCES[source].columns)
        | business_date
        | version(1)
        | run(1)
        | lineage
    )
    assert fields.keys() <= row.keys()
    return row | fields


def make_order(order_id="o1", customer_id="c1", status="delivered", **fields) -> dict:
    ids = {"order_id": order_id, "customer_id": customer_id}
    purchase = {"order_status": status, "order_purchase_timestamp": f"{DAY} 10:00:00"}
    return _make_row("orders", ids | purchase | fields)


def make_item(order_id="o1", line="1", price="10", freight="2", **fields) -> dict:
    ids = {
        "order_id": order_id,
        "order_item_id": line,
        "product_id": "p1",
        "seller_id": "s1",
    }
    return _make_row(
        "order_items", ids | {"price": price, "freight_value": freight} | fields
    )


def make_payment(order_id="o1", value="12", **fields) -> dict:
    defaults = {
        "payment_sequential": "1",
        "payment_type": "boleto",
        "payment_installments": "1",
    }
    return _make_row(
        "order_payments",
        {"order_id": order_id, "payment_value": value} | defaults | fields,
    )


def make_review(review_id="r1", order_id="o1", score="4", **fields) -> dict:
    review = {"review_id": review_id, "order_id": order_id, "review_score": score}
    return _make_row("order_reviews", review | fields)


def make_customer(customer_id="c1", unique_id="u1", state="SP", **fields) -> dict:
    ids = {"customer_id": customer_id, "customer_unique_id": unique_id}
    address = {"customer_zip_code_prefix": "01000", "customer_state": state}
    return _make_row("customers", ids | address | fields)


def make_product(product_id="p1", category="livros", **fields) -> dict:
    return _make_row(
        "products",
        {"product_id": product_id, "product_category_name": category} | fields,
    )


def make_seller(seller_id="s1", **fields) -> dict:
    return _make_row(
        "sellers", {"seller_id": seller_id, "seller_zip_code_prefix": "02000"} | fields
    )


def make_geolocation(zip_prefix="01000", lat="-23.5", lng="-46.6", **fields) -> dict:
    coordinates = {"geolocation_lat": lat, "geolocation_lng": lng}
    return _make_row(
        "geolocation",
        {"geolocation_zip_code_prefix": zip_prefix} | coordinates | fields,
    )


def make_translation(category="livros", english="books", **fields) -> dict:
    names = {
        "product_category_name": category,
        "product_category_name_english": english,
    }
    return _make_row("product_category_translation", names | fields)


def make_valid_dataset() -> dict[str, Rows]:
    """Return a two-order dataset that passes every build check."""
    return {
        "orders": [make_order(), make_order("o2", "c2", "shipped")],
        "order_items": [
            make_item(),
            make_item("o1", "2", price="5"),
            make_item("o2", price="20"),
        ],
        "order_payments": [make_payment(value="19"), make_payment("o2", "22")],
        "order_reviews": [make_review(), make_review("r2", "o2", "5")],
        "customers": [make_customer(), make_customer("c2", "u2", "RJ")],
        "products": [make_product()],
        "sellers": [make_seller()],
        "geolocation": [make_geolocation(), make_geolocation("02000")],
        "product_category_translation": [make_translation()],
    }


def frame(spark: SparkSession, source: str, rows: Rows) -> DataFrame:
    return create_local_dataframe(
        spark, [list(row.values()) for row in rows], SOURCES[source].bronze_schema
    )


def make_bronze(spark: SparkSession, **rows: Rows) -> Bronze:
    return Bronze(lambda source: frame(spark, source, rows.get(source, [])))


def append_to_bronze(lake: Lakehouse, **rows: Rows) -> None:
    """Append rows to the lakehouse's bronze tables."""
    for source, source_rows in rows.items():
        lake.bronze.table(source).append(frame(lake.spark, source, source_rows))


def write_parquet(folder: Path, rows: Rows) -> None:
    """Add a Parquet file to the folder, simulating a non-Spark producer."""
    types = {"order_date": pa.date32(), "updated_at": pa.timestamp("us")}
    schema = pa.schema([(column, types.get(column, pa.string())) for column in rows[0]])
    folder.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(folder.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / filename)


def write_to_landing(landing: Landing, folder: str, **rows: Rows) -> None:
    """Write rows to a landing zone folder, dropping the ingestion metadata columns."""
    for source, source_rows in rows.items():
        location = Path(landing.feed(source).location.path)
        raw_rows = [
            {k: v for k, v in row.items() if k not in (INGESTED_AT, *LINEAGE_COLUMNS)}
            for row in source_rows
        ]
        write_parquet(
            location / ("" if folder == REFERENCE_FOLDER else f"batch={folder}"),
            raw_rows,
        )
