"""Extract a referentially consistent slice of the bronze tables.

Sampling each table independently would produce orphan rows, so only orders are sampled. The
other tables are filtered to the raw rows related to those orders.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, concat, count_if, expr, lit, md5

from cartlake.functions.casts import as_stamp
from cartlake.models.staging import stage_source
from cartlake.operators.joins import matching
from cartlake.operators.latest import latest_by_key
from cartlake.operators.stacking import union_with_label, union_all
from cartlake.schemas import INGESTED_AT, SOURCES, UPDATED_AT
from cartlake.session import run_in_parallel_by_item
from cartlake.sources.bronze import Bronze
from cartlake.storage.scratch import materialize

# Default number of orders to sample, and the hash salt that determines which are selected.
SAMPLE_SIZE = 2000
SAMPLE_SALT = "ci-seeds"

ZIP_COLUMN = "geolocation_zip_code_prefix"

# Foreign keys that a consistent slice preserves, as (child table, column, parent table).
FOREIGN_KEYS = (
    ("order_items", "order_id", "orders"),
    ("order_payments", "order_id", "orders"),
    ("order_reviews", "order_id", "orders"),
    ("orders", "customer_id", "customers"),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
)

_SAMPLE = "sample"

# Maps each source to its join key and the upstream slice columns that supply the key values.
_SLICE_JOIN_KEYS = {
    "orders": ("order_id", {_SAMPLE: "order_id"}),
    "order_items": ("order_id", {_SAMPLE: "order_id"}),
    "order_payments": ("order_id", {_SAMPLE: "order_id"}),
    "order_reviews": ("order_id", {_SAMPLE: "order_id"}),
    "customers": ("customer_id", {"orders": "customer_id"}),
    "products": ("product_id", {"order_items": "product_id"}),
    "sellers": ("seller_id", {"order_items": "seller_id"}),
    "geolocation": (
        ZIP_COLUMN,
        {"customers": "customer_zip_code_prefix", "sellers": "seller_zip_code_prefix"},
    ),
    "product_category_translation": (
        "product_category_name",
        {"products": "product_category_name"},
    ),
}


def sample_orders(
    bronze: Bronze, size: int = SAMPLE_SIZE, salt: str = SAMPLE_SALT
) -> DataFrame:
    """Return the order IDs with the lowest salted hashes, among those with a customer in bronze.

    Sampling is deterministic, and a smaller sample is a subset of a larger one.
    """
    orders = bronze.read("orders").filter("order_id IS NOT NULL")
    eligible = matching(orders, bronze.read("customers"), "customer_id").select(
        "order_id"
    )
    hashed = eligible.distinct().withColumn(
        "sample_hash", md5(concat("order_id", lit(salt)))
    )
    return hashed.orderBy("sample_hash", "order_id").limit(size)


def _resolve_dependencies(sources: Iterable[str]) -> set[str]:
    direct = set(sources) - {_SAMPLE}
    return direct.union(
        *(_resolve_dependencies(_SLICE_JOIN_KEYS[source][1]) for source in direct)
    )


def _select_related_rows(
    bronze: Bronze, source: str, slices: dict[str, DataFrame]
) -> DataFrame:
    join_key, upstream_keys = _SLICE_JOIN_KEYS[source]
    keys_df = union_all(
        slices[table].selectExpr(f"{c} AS {join_key}")
        for table, c in upstream_keys.items()
    )
    df = matching(bronze.read(source), keys_df, join_key)
    if source == "order_items":
        return df.filter("product_id IS NOT NULL AND seller_id IS NOT NULL")
    if source == "geolocation":
        timestamped_df = df.selectExpr("*", f"{as_stamp(INGESTED_AT)} AS arrived_at")
        return latest_by_key(
            timestamped_df, [ZIP_COLUMN], ["arrived_at", UPDATED_AT], df.columns
        )
    return df


def extract_slice(
    bronze: Bronze, order_ids: DataFrame, sources: Iterable[str] = SOURCES
) -> Bronze:
    """Extract the raw rows related to the given orders, including all versions and duplicates.

    Items with a null product or seller ID are dropped, and geolocation is deduplicated to the
    latest row per zip prefix. Each table is scanned once, and slices are materialized in
    dependency order.
    """
    spark = order_ids.sparkSession
    slices = {_SAMPLE: materialize(order_ids.select("order_id"))}
    pending = _resolve_dependencies(sources)
    while ready := [
        s for s in pending if _SLICE_JOIN_KEYS[s][1].keys() <= slices.keys()
    ]:
        slices |= run_in_parallel_by_item(
            spark,
            lambda s: materialize(
                _select_related_rows(bronze, s, slices).hint("rebalance")
            ),
            ready,
        )
        pending.difference_update(ready)
    return Bronze(slices.__getitem__)


def row_counts(bronze: Bronze) -> DataFrame:
    counts = {
        source: bronze.read(source).selectExpr("count(1) AS row_count")
        for source in SOURCES
    }
    return union_with_label("table_name", counts)


def orphan_counts(bronze: Bronze) -> DataFrame:
    """Count child rows and orphan rows per foreign key. A null key counts as an orphan."""
    ids_by_foreign_key = {
        f"{child}.{column}": union_all(
            [
                bronze.read(child).selectExpr(f"{column} AS id", "true AS is_child"),
                bronze.read(parent).selectExpr(f"{column} AS id", "false AS is_child"),
                # A placeholder row keeps the foreign key in the result if both tables are empty.
                bronze.read(parent).sparkSession.sql("SELECT false AS is_child"),
            ]
        )
        for child, column, parent in FOREIGN_KEYS
    }
    counts_by_id = (
        union_with_label("link_name", ids_by_foreign_key)
        .groupBy("link_name", "id")
        .agg(
            count_if("is_child").alias("children"),
            bool_and("is_child").alias("no_parent"),
        )
    )
    return counts_by_id.groupBy("link_name").agg(
        F.sum("children").alias("child_rows"),
        expr("sum(if(id IS NULL OR no_parent, children, 0)) AS orphan_rows"),
    )


def slice_profile(bronze: Bronze) -> DataFrame:
    """Return a one-row profile showing whether a slice is varied enough for the quality checks."""
    combined_df = union_all(
        [
            stage_source(bronze.read("orders"), "orders").select(
                "order_status", INGESTED_AT
            ),
            bronze.read("customers").select("customer_state"),
            stage_source(bronze.read("order_reviews"), "order_reviews").select(
                "review_score"
            ),
        ]
    )
    return combined_df.selectExpr(
        "count(DISTINCT order_status) AS distinct_order_status",
        "count(DISTINCT customer_state) AS distinct_customer_state",
        "min(review_score) AS review_score_min",
        "max(review_score) AS review_score_max",
        "round(avg(review_score), 4) AS review_score_avg",
        f"min({INGESTED_AT}) AS min_ingested_at",
        f"max({INGESTED_AT}) AS max_ingested_at",
    )
