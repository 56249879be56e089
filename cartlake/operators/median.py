"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, struct


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, bucket_width: float
) -> DataFrame:
    """Compute each group's `median`, ignoring nulls. Even counts average the two middle values.

    Spark's built-in `median` collects all values of a group in one task. Here a histogram first
    finds the one or two buckets containing the middle values, and only their distinct values are
    ranked. `bucket_width` does not affect the result, but should spread a group over many buckets.
    `df` is read twice.
    """
    values = df.filter(col(value_col).isNotNull()).select(
        struct(*group_cols).alias("group"),
        floor(col(value_col) / bucket_width).alias("bucket"),
        col(value_col).alias("value"),
    )

    group_window = Window.partitionBy("group")
    histogram = (
        values.groupBy("group", "bucket")
        .count()
        .select(
            "*",
            (F.sum("count").over(group_window.orderBy("bucket")) - col("count")).alias(
                "below"
            ),
            F.sum("count").over(group_window).alias("total"),
        )
    )
    median_buckets = histogram.selectExpr(
        "group",
        "bucket",
        "count AS bucket_rows",
        "(total + 1) DIV 2 - below AS lower_rank",
        "(total + 2) DIV 2 - below AS upper_rank",
    ).filter("upper_rank >= 1 AND lower_rank <= bucket_rows")

    candidates = values.join(median_buckets, ["group", "bucket"])
    value_counts = candidates.groupBy(
        "group", "bucket", "lower_rank", "upper_rank", "value"
    ).count()
    bucket_window = Window.partitionBy("group", "bucket").orderBy("value")
    ranked = value_counts.withColumn("through", F.sum("count").over(bucket_window))
    lower = "min(value) FILTER (WHERE through >= lower_rank)"
    upper = "min(value) FILTER (WHERE through >= upper_rank)"
    medians = ranked.groupBy("group").agg(expr(f"({lower} + {upper}) / 2 AS median"))
    return medians.select("group.*", "median")
