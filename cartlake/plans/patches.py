"""Compute incremental patches for a table from the changes in its inputs.

Patching gives the same result as a full rewrite, but shuffles and writes only the affected rows.
Each builder takes the last processed input versions (`seen`) and a temporary folder (`work`),
and returns None if the change history since those versions is no longer available.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from cartlake.models import gold
from cartlake.models.silver import quarantine
from cartlake.models.warehouse import (
    CUSTOMERS,
    DAILY_SALES,
    FACT,
    ITEMS,
    ORDERS,
    PRODUCTS,
    QUARANTINE,
    Warehouse,
)
from cartlake.operators.stacking import union_all
from cartlake.storage.files import Folder
from cartlake.storage.scratch import materialize

Versions = Mapping[str, int]


class Patch(NamedTuple):
    """The rows to upsert and the keys to delete."""

    rows: DataFrame
    removed: DataFrame | None = None


def get_affected_dates(warehouse: Warehouse, since: int) -> list[date | None] | None:
    """Return order dates of fact rows written or replaced after a version, or None if unknown."""
    changed_df = warehouse[FACT].changed_since(since)
    if changed_df is None:
        return None
    return [
        row.order_date for row in changed_df.select("order_date").distinct().collect()
    ]


def date_predicate(dates: Sequence[date | None]) -> str:
    """Build an `order_date` predicate that pushes down to the Parquet scan. None matches nulls."""
    literals = ", ".join(f"DATE '{day}'" for day in sorted(filter(None, dates)))
    predicate = f"order_date IN ({literals})" if literals else "false"
    return f"{predicate} OR order_date IS NULL" if None in dates else predicate


def fact_rows(
    warehouse: Warehouse, items: DataFrame, order_ids: DataFrame, work: Folder
) -> DataFrame:
    """Build fact rows for the given silver order items, whose orders must all be in `order_ids`."""
    orders = warehouse[ORDERS].candidates(order_ids, "order_id", work)
    customers = warehouse[CUSTOMERS].candidates(orders, "customer_id", work)
    # All three inputs grow with the batch size, so avoid broadcasting them through the driver.
    return gold.fct_order_items(items.hint("merge"), orders, customers.hint("merge"))


def _build_replacement_patch(
    keys: DataFrame, recomputed_df: DataFrame, work: Folder
) -> Patch:
    """Build a patch that upserts the recomputed rows and deletes any `keys` left without a row."""
    upserts_df = materialize(recomputed_df, work)
    return Patch(upserts_df, removed=keys.subtract(upserts_df.select(*keys.columns)))


def _build_fact_patch(
    warehouse: Warehouse, seen: Versions, work: Folder
) -> Patch | None:
    changes = [
        warehouse[name].upserted_since(seen[name])
        for name in (ITEMS, ORDERS, CUSTOMERS)
    ]
    if any(change is None for change in changes):
        return None
    items, orders, customers = changes
    affected_items = order_ids = items
    if any(
        warehouse[name].snapshot().version != seen[name] for name in (ORDERS, CUSTOMERS)
    ):
        # Hash collisions are harmless: a false match is recomputed to its existing fact row.
        customer_orders = warehouse[ORDERS].candidates(customers, "customer_id", work)
        order_ids = union_all(
            df.select("order_id") for df in (items, orders, customer_orders)
        )
        affected_items = warehouse[ITEMS].candidates(order_ids, "order_id", work)
    invalid_items = items.filter(f"({gold.VALID_SALE_CONDITION}) IS NOT TRUE")
    return Patch(
        fact_rows(warehouse, affected_items, order_ids, work), removed=invalid_items
    )


def _build_quarantine_patch(
    warehouse: Warehouse, seen: Versions, work: Folder
) -> Patch | None:
    items = warehouse[ITEMS].upserted_since(seen[ITEMS])
    if items is None:
        return None
    corrected_items = warehouse[QUARANTINE].matching(
        items.filter(gold.VALID_SALE_CONDITION), "order_item_key", work
    )
    return Patch(quarantine(items), removed=corrected_items)


def _build_customer_patch(
    warehouse: Warehouse, seen: Versions, work: Folder
) -> Patch | None:
    # Include replaced rows: reassigning a customer_id also affects its old customer_unique_id.
    changed_df = warehouse[CUSTOMERS].changed_since(seen[CUSTOMERS])
    if changed_df is None:
        return None
    unique_ids = materialize(changed_df.select("customer_unique_id").distinct(), work)
    customers = warehouse[CUSTOMERS].matching(unique_ids, "customer_unique_id", work)
    return _build_replacement_patch(
        unique_ids.toDF("customer_sk"), gold.dim_customer(customers), work
    )


def _build_product_patch(
    warehouse: Warehouse, seen: Versions, work: Folder
) -> Patch | None:
    products = warehouse[PRODUCTS].upserted_since(seen[PRODUCTS])
    return None if products is None else Patch(gold.dim_product(products))


def _build_daily_sales_patch(
    warehouse: Warehouse, seen: Versions, work: Folder
) -> Patch | None:
    dates = get_affected_dates(warehouse, since=seen[FACT])
    if dates is None:
        return None
    predicate = date_predicate(dates)
    recomputed_df = gold.fct_daily_sales(warehouse.read(FACT).filter(predicate))
    return _build_replacement_patch(
        warehouse.read(DAILY_SALES).filter(predicate).select("date_key"),
        recomputed_df,
        work,
    )


PATCH_BUILDERS: dict[str, Callable[[Warehouse, Versions, Folder], Patch | None]] = {
    FACT: _build_fact_patch,
    QUARANTINE: _build_quarantine_patch,
    "dim_customer": _build_customer_patch,
    "dim_product": _build_product_patch,
    DAILY_SALES: _build_daily_sales_patch,
}
