"""Sales measure definitions over the order item fact table.

The daily sales table and all reports share these definitions to keep dashboards consistent.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

DISTINCT_COUNTS = {"order_count": "order_id", "customer_count": "customer_sk"}
LINE_COUNTS = {
    "order_item_count": "true",
    "canceled_item_count": "order_status = 'canceled'",
}
SUMS = {
    "revenue": "price",
    "freight_amount": "freight_value",
    "gross_amount": "gross_amount",
}
# A ratio is null when its denominator is zero.
RATIOS = {
    "average_order_value": ("revenue", "order_count"),
    "freight_share": ("freight_amount", "revenue"),
}


def _aggregate_sql(name: str) -> str:
    if name in RATIOS:
        return f"try_divide({', '.join(map(_aggregate_sql, RATIOS[name]))})"
    if name in DISTINCT_COUNTS:
        return f"count(DISTINCT {DISTINCT_COUNTS[name]})"
    return f"sum({SUMS[name]})" if name in SUMS else f"count_if({LINE_COUNTS[name]})"


def measure_columns(*names: str) -> list[Column]:
    """Return aliased aggregate expressions for the given measures, for use in `agg`."""
    return [expr(f"{_aggregate_sql(name)} AS {name}") for name in names]
