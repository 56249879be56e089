"""Query entry points for the dump and manifest in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators.stacking import union_with_label
from cartlake.schemas import DEFAULT_CUTOFF, UPDATED_AT
from cartlake.sources.clocks import (
    ORDER_JOIN_KEYS,
    get_order_timestamps,
    with_child_timestamps,
)
from cartlake.sources.dump import Dump, read_records
from cartlake.storage.scratch import materialize

_CHILD_ID_COLUMNS = {
    "order_items": "order_item_id",
    "order_payments": "payment_sequential",
    "order_reviews": "review_id",
    "customers": "customer_unique_id",
}


def landing_order_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase date and latest lifecycle timestamp of each order in the dump."""
    return get_order_timestamps(Dump.from_records(read_records(spark, data_dir)))


def landing_child_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event-time columns for items, payments, reviews and customers, including orphans."""
    dump = Dump.from_records(read_records(spark, data_dir))
    orders_df = materialize(get_order_timestamps(dump))
    child_dfs = {
        source: with_child_timestamps(
            source, dump.read(source), orders_df, keep_orphans=True
        ).selectExpr(
            f"{join_key} AS parent_id",
            f"{_CHILD_ID_COLUMNS[source]} AS child_id",
            "order_date",
            UPDATED_AT,
        )
        for source, join_key in ORDER_JOIN_KEYS.items()
    }
    return union_with_label("table_name", child_dfs)
