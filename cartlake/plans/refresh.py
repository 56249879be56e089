"""Refresh a single stored table. Every step is safe to retry after an interruption.

Each function returns the number of keys upserted, or the row count if it overwrote the table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cartlake.models.silver import VERSION_PRECEDENCE, SILVER_MODELS
from cartlake.models.warehouse import FACT, ITEMS, Warehouse
from cartlake.operators.latest import filter_newer_records
from cartlake.plans.patches import PATCH_BUILDERS, fact_rows
from cartlake.sources.bronze import Bronze
from cartlake.storage.scratch import temporary_folder


@dataclass(frozen=True)
class RefreshPolicy:
    """Options for how an incremental build updates existing data.

    precedence: By default an incoming row replaces the stored row with the same key, even a
        newer one. If set, the incoming row must rank higher, so the result does not depend
        on how the input was batched into builds.
    follow_parents: By default a fact row is refreshed only when its order item is ingested. If set,
        changed or late orders and customers also refresh it, and invalidated items are deleted.
    patch: By default the quarantine, dimension and daily sales tables are overwritten. If set,
        only the affected keys are recomputed, which is cheaper when a small part of a large
        warehouse changes. The result is the same.
    """

    precedence: tuple[str, ...] | None = None
    follow_parents: bool = False
    patch: bool = False


# The latest load takes precedence, and only order item changes refresh the fact table.
ARRIVAL_POLICY = RefreshPolicy()
# Matches a full rebuild, except that translation changes apply only when products are re-ingested.
EXACT_POLICY = RefreshPolicy(
    precedence=VERSION_PRECEDENCE, follow_parents=True, patch=True
)

POLICIES = {
    "arrival": ARRIVAL_POLICY,
    "patch": RefreshPolicy(patch=True),
    "exact": EXACT_POLICY,
}


def upsert_silver(
    warehouse: Warehouse,
    name: str,
    raw_df: DataFrame,
    bronze: Bronze,
    precedence: Sequence[str] | None = None,
    commit_metadata: Mapping | None = None,
) -> int:
    """Deduplicate bronze rows by key and upsert them into a keyed silver table."""
    model = SILVER_MODELS[name]
    table = warehouse[name]
    if not precedence or not table.exists():
        return table.upsert(
            model.to_store(raw_df, bronze, precedence or VERSION_PRECEDENCE),
            marks=commit_metadata,
        )
    incoming_df = model.finish(model.versions(raw_df), bronze)
    with temporary_folder(warehouse.spark, "upsert") as temp_dir:
        existing_df = table.candidates(incoming_df, model.key, temp_dir)
        return table.upsert(
            filter_newer_records(incoming_df, existing_df, model.key, precedence),
            marks=commit_metadata,
        )


def refresh_silver(
    warehouse: Warehouse,
    name: str,
    bronze: Bronze,
    policy: RefreshPolicy,
    full: bool = False,
) -> int:
    """Upsert the bronze rows ingested after the silver table's watermark.

    The watermark uses ingestion time. Event timestamps can be in the future or, for a late order,
    in the past, so an event-time watermark would silently drop new rows.
    """
    model = SILVER_MODELS[name]
    table = warehouse[name]
    if full or not table.exists():
        return table.overwrite(model.to_store(bronze.read(model.source), bronze))
    raw_df = bronze.arrivals(model.source, after=table.watermark())
    return (
        0
        if raw_df is None
        else upsert_silver(warehouse, name, raw_df, bronze, policy.precedence)
    )


def refresh_model(
    warehouse: Warehouse, name: str, policy: RefreshPolicy, full: bool = False
) -> int:
    """Refresh a table that is derived from other stored tables."""
    incremental = not full and warehouse[name].exists()
    if incremental and name == FACT and not policy.follow_parents:
        return _upsert_ingested_items(warehouse)
    return _sync_model(
        warehouse, name, may_patch=incremental and (policy.patch or name == FACT)
    )


def _sync_model(warehouse: Warehouse, name: str, may_patch: bool) -> int:
    """Patch or overwrite a table so that it matches its model over the current inputs."""
    table = warehouse[name]
    model = warehouse.models[name]
    input_versions = {
        parent: warehouse[parent].snapshot().version for parent in model.inputs
    }
    processed_versions = (
        table.snapshot().marks if may_patch and name in PATCH_BUILDERS else {}
    )
    if processed_versions == input_versions:
        return 0
    if processed_versions:
        with temporary_folder(warehouse.spark, "patch") as temp_dir:
            if patch := PATCH_BUILDERS[name](warehouse, processed_versions, temp_dir):
                return table.upsert(patch.rows, patch.removed, input_versions)
    return table.overwrite(model.to_store(warehouse), input_versions)


def _upsert_ingested_items(warehouse: Warehouse) -> int:
    items = warehouse[ITEMS].arrivals(after=warehouse[FACT].watermark())
    if items is None:
        return 0
    with temporary_folder(warehouse.spark, "upsert") as temp_dir:
        return warehouse[FACT].upsert(fact_rows(warehouse, items, items, temp_dir))
