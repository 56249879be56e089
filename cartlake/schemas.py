"""Definitions of the nine marketplace sources and their schemas in each raw layer.

Source values are stored as strings in the dump, landing and bronze layers. Each column's
`ColumnType` declares its logical type, which determines how it is cast in staging.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from enum import Enum

INGESTED_AT = "_ingested_at"
UPDATED_AT = "updated_at"
LINEAGE_COLUMNS = ("_source_file", "_batch_id")

REFERENCE_FOLDER = "_reference"
# Last date included in the backfill. Later dates are queued for the daily load.
DEFAULT_CUTOFF = date(2018, 6, 30)


class ColumnType(Enum):
    TEXT = "text"
    NUMBER = "number"
    WHOLE = "whole"
    TIME = "time"


@dataclass(frozen=True)
class Source:
    """A source definition. Daily sources land in date folders, others in the reference folder."""

    name: str
    daily: bool
    columns: Mapping[str, ColumnType]

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def time_columns(self) -> list[str]:
        return [
            column for column, dtype in self.columns.items() if dtype is ColumnType.TIME
        ]

    @property
    def dump_schema(self) -> str:
        return ", ".join(f"{column} STRING" for column in self.columns)

    @property
    def landing_schema(self) -> str:
        order_date_ddl = "order_date DATE, " if self.daily else ""
        return f"{self.dump_schema}, {order_date_ddl}{UPDATED_AT} TIMESTAMP_NTZ"

    @property
    def bronze_schema(self) -> str:
        return f"{self.landing_schema}, {INGESTED_AT} STRING, _source_file STRING, _batch_id STRING"


_SOURCE_DEFINITIONS = (
    Source(
        "orders",
        daily=True,
        columns={
            "order_id": ColumnType.TEXT,
            "customer_id": ColumnType.TEXT,
            "order_status": ColumnType.TEXT,
            "order_purchase_timestamp": ColumnType.TIME,
            "order_approved_at": ColumnType.TIME,
            "order_delivered_carrier_date": ColumnType.TIME,
            "order_delivered_customer_date": ColumnType.TIME,
            "order_estimated_delivery_date": ColumnType.TIME,
        },
    ),
    Source(
        "order_items",
        daily=True,
        columns={
            "order_id": ColumnType.TEXT,
            "order_item_id": ColumnType.WHOLE,
            "product_id": ColumnType.TEXT,
            "seller_id": ColumnType.TEXT,
            "shipping_limit_date": ColumnType.TIME,
            "price": ColumnType.NUMBER,
            "freight_value": ColumnType.NUMBER,
        },
    ),
    Source(
        "order_payments",
        daily=True,
        columns={
            "order_id": ColumnType.TEXT,
            "payment_sequential": ColumnType.WHOLE,
            "payment_type": ColumnType.TEXT,
            "payment_installments": ColumnType.WHOLE,
            "payment_value": ColumnType.NUMBER,
        },
    ),
    Source(
        "order_reviews",
        daily=True,
        columns={
            "review_id": ColumnType.TEXT,
            "order_id": ColumnType.TEXT,
            "review_score": ColumnType.WHOLE,
            "review_comment_title": ColumnType.TEXT,
            "review_comment_message": ColumnType.TEXT,
            "review_creation_date": ColumnType.TIME,
            "review_answer_timestamp": ColumnType.TIME,
        },
    ),
    Source(
        "customers",
        daily=True,
        columns={
            "customer_id": ColumnType.TEXT,
            "customer_unique_id": ColumnType.TEXT,
            "customer_zip_code_prefix": ColumnType.TEXT,
            "customer_city": ColumnType.TEXT,
            "customer_state": ColumnType.TEXT,
        },
    ),
    Source(
        "products",
        daily=False,
        columns={
            "product_id": ColumnType.TEXT,
            "product_category_name": ColumnType.TEXT,
            "product_name_lenght": ColumnType.WHOLE,
            "product_description_lenght": ColumnType.WHOLE,
            "product_photos_qty": ColumnType.WHOLE,
            "product_weight_g": ColumnType.NUMBER,
            "product_length_cm": ColumnType.NUMBER,
            "product_height_cm": ColumnType.NUMBER,
            "product_width_cm": ColumnType.NUMBER,
        },
    ),
    Source(
        "sellers",
        daily=False,
        columns={
            "seller_id": ColumnType.TEXT,
            "seller_zip_code_prefix": ColumnType.TEXT,
            "seller_city": ColumnType.TEXT,
            "seller_state": ColumnType.TEXT,
        },
    ),
    Source(
        "geolocation",
        daily=False,
        columns={
            "geolocation_zip_code_prefix": ColumnType.TEXT,
            "geolocation_lat": ColumnType.NUMBER,
            "geolocation_lng": ColumnType.NUMBER,
            "geolocation_city": ColumnType.TEXT,
            "geolocation_state": ColumnType.TEXT,
        },
    ),
    Source(
        "product_category_translation",
        daily=False,
        columns={
            "product_category_name": ColumnType.TEXT,
            "product_category_name_english": ColumnType.TEXT,
        },
    ),
)

SOURCES = {source.name: source for source in _SOURCE_DEFINITIONS}
DAILY_SOURCES = tuple(source.name for source in _SOURCE_DEFINITIONS if source.daily)
