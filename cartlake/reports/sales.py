"""Sales reports on the order item fact table and its dimensions, including all order statuses.

Window functions run only on aggregated data: one row per month, state or top category.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    expr,
    lit,
    row_number,
    trunc,
    try_divide,
)

from cartlake.models.gold import UNKNOWN
from cartlake.models.measures import DISTINCT_COUNTS, RATIOS, SUMS, measure_columns
from cartlake.operators.cube import aggregate_cube
from cartlake.operators.joins import skew_join


def _with_dimension_attribute(
    df: DataFrame, dimension: DataFrame, join_key: str, attribute: str
) -> DataFrame:
    return skew_join(df, dimension.select(join_key, attribute), join_key).fillna(
        {attribute: UNKNOWN}
    )


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    return _with_dimension_attribute(df, products, "product_sk", "product_category")


def with_state(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's latest state, which may differ from the order's destination state."""
    return _with_dimension_attribute(df, customers, "customer_sk", "customer_state")


def revenue_trend(sales_lines: DataFrame) -> DataFrame:
    """Return monthly revenue with the previous calendar month's revenue and a running total."""
    dated_lines = sales_lines.filter("order_date IS NOT NULL")
    monthly_totals = dated_lines.groupBy(
        trunc("order_date", "month").alias("month_start")
    ).agg(*measure_columns("order_count", "revenue"))
    month_window = Window.orderBy(expr("year(month_start) * 12 + month(month_start)"))
    return monthly_totals.select(
        "*",
        F.sum("revenue")
        .over(month_window.rangeBetween(-1, -1))
        .alias("previous_month_revenue"),
        F.sum("revenue").over(month_window).alias("cumulative_revenue"),
    )


def top_categories(
    sales_lines: DataFrame, products: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top `count` categories by revenue rounded to the cent, breaking ties by name."""
    by_category = with_category(sales_lines, products).groupBy("product_category")
    totals = by_category.agg(
        *measure_columns("revenue", "order_item_count", "order_count")
    )
    sort_cols = [F.round("revenue", 2).desc(), col("product_category")]
    rank = row_number().over(Window.orderBy(sort_cols))
    return (
        totals.orderBy(sort_cols).limit(count).select(rank.alias("category_rank"), "*")
    )


def revenue_by_state(sales_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return revenue, order count, customer count and share of total revenue per state."""
    by_state = with_state(sales_lines, customers).groupBy("customer_state")
    totals = by_state.agg(*measure_columns("revenue", "order_count", "customer_count"))
    return totals.selectExpr(
        "*", "try_divide(revenue, sum(revenue) OVER ()) AS revenue_share"
    )


def freight_share_by_category(sales_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return freight as a share of revenue per category."""
    # Price and freight are additive, so pre-aggregate by product before joining the dimension.
    product_totals = sales_lines.groupBy("product_sk").agg(
        F.sum("price").alias("price"), F.sum("freight_value").alias("freight_value")
    )
    by_category = with_category(product_totals, products).groupBy("product_category")
    return by_category.agg(
        *measure_columns("revenue", "freight_amount", "freight_share")
    )


def measure_cube(
    sales_lines: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build a sales cube over month, category and state. Null marks a rolled-up dimension."""
    enriched_lines = with_state(with_category(sales_lines, products), customers)
    month = coalesce(date_format("order_date", "yyyy-MM"), lit(UNKNOWN))
    totals = aggregate_cube(
        enriched_lines.withColumn("order_month", month),
        ("order_month", "product_category", "customer_state"),
        distinct=DISTINCT_COUNTS,
        sums={name: SUMS[name] for name in ("revenue", "freight_amount")},
    )
    return totals.withColumns(
        {name: try_divide(*operands) for name, operands in RATIOS.items()}
    )
