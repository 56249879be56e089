"""Data contracts for the stored warehouse tables, verified independently of any build.

If the jobs stop altogether, no build runs and no build check fails. These checks cover that case.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from cartlake.models.warehouse import Warehouse
from cartlake.quality.checks import Check, Fresh, RowCountBetween
from cartlake.quality.runner import Report, run_checks
from cartlake.quality.suite import FRESHNESS_TAG, VOLUME_TAG
from cartlake.schemas import INGESTED_AT
from cartlake.session import run_in_parallel_by_item
from cartlake.storage.tables import Table

log = logging.getLogger(__name__)

# Expected row counts for the full warehouse. Pass new bounds to `verify_contracts` as it grows.
ROW_COUNTS = (
    RowCountBetween("silver_orders", low=80_000, high=120_000, tag=VOLUME_TAG),
    RowCountBetween("dim_customer", low=70_000, high=110_000, tag=VOLUME_TAG),
    RowCountBetween("fct_order_items", low=90_000, high=130_000, tag=VOLUME_TAG),
    RowCountBetween("fct_daily_sales", low=400, high=800, tag=VOLUME_TAG),
)

# The columns and types that downstream consumers of the gold layer rely on.
GOLD_SCHEMAS = {
    "dim_customer": {
        "customer_sk": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
        "updated_at": "timestamp_ntz",
    },
    "dim_date": {
        "date_key": "int",
        "date_actual": "date",
        "year_number": "bigint",
        "quarter_number": "bigint",
        "month_number": "bigint",
        "week_number": "bigint",
        "day_of_month": "bigint",
        "day_name": "string",
        "month_name": "string",
        "is_weekend": "int",
    },
    "dim_product": {
        "product_sk": "string",
        "product_id": "string",
        "product_category_name": "string",
        "product_category": "string",
        "product_name_length": "int",
        "product_description_length": "int",
        "product_photos_qty": "int",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
        "updated_at": "timestamp_ntz",
    },
    "fct_order_items": {
        "order_item_key": "string",
        "order_id": "string",
        "order_item_id": "int",
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_sk": "string",
        "product_id": "string",
        "product_sk": "string",
        "seller_id": "string",
        "order_status": "string",
        "order_date": "date",
        "date_key": "int",
        "order_purchase_timestamp": "timestamp_ntz",
        "price": "double",
        "freight_value": "double",
        "gross_amount": "double",
        "updated_at": "timestamp_ntz",
        "_ingested_at": "timestamp_ntz",
    },
    "fct_daily_sales": {
        "date_key": "int",
        "order_date": "date",
        "order_count": "bigint",
        "order_item_count": "bigint",
        "revenue": "double",
        "freight_amount": "double",
        "gross_amount": "double",
        "average_order_value": "double",
        "customer_count": "bigint",
        "canceled_item_count": "bigint",
    },
}


def table_contracts(as_of: datetime | None = None) -> list[Check]:
    """Return the row count checks and 7-day freshness checks at `as_of` (UTC, default now)."""
    return [
        *ROW_COUNTS,
        Fresh("silver_orders", INGESTED_AT, as_of=as_of, days=7, tag=FRESHNESS_TAG),
        Fresh("fct_order_items", INGESTED_AT, as_of=as_of, days=7, tag=FRESHNESS_TAG),
    ]


def verify_contracts(warehouse: Warehouse, contracts: Sequence[Check]) -> Report:
    """Verify every contract and log the result. A missing table fails its contracts."""
    return run_checks(warehouse, contracts).announce()


@dataclass(frozen=True)
class SchemaDrift:
    """Sorted names of the columns that differ between a stored table and its expected schema."""

    missing: list[str]
    extra: list[str]
    wrong_type: list[str]

    @property
    def passed(self) -> bool:
        return not (self.missing or self.extra or self.wrong_type)


def detect_schema_drift(table: Table, expected: Mapping[str, str]) -> SchemaDrift:
    """Compare column names and types, ignoring order. A missing table lacks every column."""
    actual = table.stored_columns() if table.exists() else {}
    return SchemaDrift(
        missing=sorted(expected.keys() - actual.keys()),
        extra=sorted(actual.keys() - expected.keys()),
        wrong_type=sorted(
            c for c in expected.keys() & actual.keys() if expected[c] != actual[c]
        ),
    )


def verify_gold_schemas(warehouse: Warehouse) -> dict[str, SchemaDrift]:
    """Return the schema drift of each gold table and log the overall result."""

    def detect_table_drift(name: str) -> SchemaDrift:
        return detect_schema_drift(warehouse[name], GOLD_SCHEMAS[name])

    drift_by_table = run_in_parallel_by_item(
        warehouse.spark, detect_table_drift, GOLD_SCHEMAS
    )
    if drifted_tables := [
        name for name, drift in drift_by_table.items() if not drift.passed
    ]:
        log.warning("FAILED: the schemas of %s have drifted", ", ".join(drifted_tables))
    else:
        log.info("PASSED: all %d gold schemas", len(drift_by_table))
    return drift_by_table
