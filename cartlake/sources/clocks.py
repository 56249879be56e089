"""Derive the two event-time columns for records in the dump.

`order_date` is the purchase date and determines the landing partition. `updated_at` is the latest
lifecycle timestamp. It can be in the future, so it is used to order versions, never to filter them.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from cartlake.functions.casts import as_time
from cartlake.functions.literals import time_literal
from cartlake.operators.joins import anti_join
from cartlake.operators.stacking import union_all
from cartlake.schemas import SOURCES, UPDATED_AT
from cartlake.sources.dump import Dump

# Products, sellers, geolocations and translations have no timestamps; this predates every order.
REFERENCE_UPDATED_AT = datetime(2016, 1, 1)

# Key used to join each daily child source to orders.
ORDER_JOIN_KEYS = {
    "order_items": "order_id",
    "order_payments": "order_id",
    "order_reviews": "order_id",
    "customers": "customer_id",
}


def _latest_timestamp_expr(source: str) -> str:
    timestamps = [as_time(column) for column in SOURCES[source].time_columns] or [
        "NULL"
    ]
    return (
        f"greatest({', '.join(timestamps)})" if len(timestamps) > 1 else timestamps[0]
    )


def with_order_timestamps(orders_df: DataFrame) -> DataFrame:
    """Add each order's purchase date and latest parseable timestamp."""
    return orders_df.selectExpr(
        "*",
        f"date({as_time('order_purchase_timestamp')}) AS order_date",
        f"{_latest_timestamp_expr('orders')} AS {UPDATED_AT}",
    )


def with_child_timestamps(
    source: str, child_df: DataFrame, orders_df: DataFrame, keep_orphans: bool = False
) -> DataFrame:
    """Add the order date and the child's latest timestamp, falling back to the order's.

    The dump is not deduplicated, so a child appears once per matching row of `orders_df`, and
    either side may have a hot key. AQE can split skewed partitions on both sides of an inner join
    but only one side of a left join, so orphan records are unioned in separately.
    """
    join_key = ORDER_JOIN_KEYS[source]
    timestamps_df = orders_df.selectExpr(
        join_key, "order_date", f"{UPDATED_AT} AS order_updated_at"
    )
    joined_df = child_df.join(timestamps_df, join_key)
    if keep_orphans:
        joined_df = union_all([joined_df, anti_join(child_df, orders_df, join_key)])
    updated_at_expr = (
        f"coalesce({_latest_timestamp_expr(source)}, order_updated_at) AS {UPDATED_AT}"
    )
    return joined_df.selectExpr(*child_df.columns, "order_date", updated_at_expr)


def get_order_timestamps(dump: Dump) -> DataFrame:
    """Return the join keys and event-time columns that child sources need from each order."""
    orders_df = with_order_timestamps(dump.read("orders"))
    return orders_df.select("order_id", "customer_id", "order_date", UPDATED_AT)


def with_landing_timestamps(
    source: str, df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Add the event-time columns required by the source's landing schema."""
    if source == "orders":
        return with_order_timestamps(df)
    if source in ORDER_JOIN_KEYS:
        return with_child_timestamps(source, df, orders_df)
    return df.selectExpr("*", f"{time_literal(REFERENCE_UPDATED_AT)} AS {UPDATED_AT}")
