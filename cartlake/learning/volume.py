"""Forecast daily order volume from trend and weekly seasonality."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, sqrt

from cartlake.learning.linear import fit_least_squares
from cartlake.operators.joins import skew_join
from cartlake.storage.scratch import materialize

# Sample weights decay with this half-life, so the model adapts to changes in the trend.
HALF_LIFE_DAYS = 180

_WEEKDAY_FEATURES = {
    f"weekday_{n}": f"double(weekday(batch_date) = {n})" for n in range(1, 7)
}


def predict_order_volume(
    orders: DataFrame, manifest: DataFrame, train_through: date
) -> DataFrame:
    """Train on manifest dates through `train_through` and predict `expected_orders` for later ones.

    A second fit downweights days with large residuals in the first fit, such as sales events.
    """
    daily_counts = orders.groupBy(col("order_date").alias("batch_date")).count()
    features_df = materialize(
        skew_join(manifest, daily_counts, "batch_date").selectExpr(
            "batch_date",
            "coalesce(count, 0) AS order_count",
            f"double(datediff(batch_date, DATE '{train_through}')) AS days_ahead",
            *(f"{sql} AS {name}" for name, sql in _WEEKDAY_FEATURES.items()),
        )
    )
    train_df = features_df.filter("days_ahead <= 0")
    features = ["days_ahead", *_WEEKDAY_FEATURES]

    prediction = lit(0.0)
    if not train_df.isEmpty():
        recency_weight = expr(f"pow(2, days_ahead / {HALF_LIFE_DAYS})")
        initial_fit = fit_least_squares(
            train_df.withColumn("weight", recency_weight), features, "order_count"
        )
        # A count's standard deviation is about its square root; up to twice that is not an outlier.
        scaled_residual = F.abs(col("order_count") - initial_fit) / (
            2 * sqrt(greatest(initial_fit, lit(1.0)))
        )
        weight = recency_weight / greatest(scaled_residual, lit(1.0))
        prediction = fit_least_squares(
            train_df.withColumn("weight", weight), features, "order_count"
        )
    return features_df.filter("days_ahead > 0").select(
        "batch_date",
        "order_count",
        greatest(prediction, lit(0.0)).alias("expected_orders"),
    )
