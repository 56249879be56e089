"""Predict the risk of a low review score from an order's status and delivery times."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr, lit

from cartlake.learning.linear import fit_logistic
from cartlake.quality.suite import ORDER_STATUSES
from cartlake.storage.scratch import materialize

_DAYS_LATE = "datediff(order_delivered_customer_date, order_estimated_delivery_date)"
_DELIVERY_DAYS = "datediff(order_delivered_customer_date, order_purchase_timestamp)"

# All features are small integers, so any number of orders aggregates to a few weighted rows.
FEATURES = {
    **{f"is_{status}": f"order_status = '{status}'" for status in ORDER_STATUSES},
    "never_approved": "order_approved_at IS NULL",
    "never_shipped": "order_delivered_carrier_date IS NULL",
    "never_arrived": "order_delivered_customer_date IS NULL",
    "arrived_late": f"{_DAYS_LATE} > 0",
    "weeks_late": f"least(greatest({_DAYS_LATE}, 0) DIV 7, 4)",
    "weeks_under_way": f"least(greatest({_DELIVERY_DAYS}, 0) DIV 7, 8)",
}


def predict_low_review_risk(
    orders: DataFrame, reviews: DataFrame, train_through: date
) -> DataFrame:
    """Train on reviewed orders through `train_through` and predict `risk` for later ones.

    An order is labeled `is_low` if its lowest valid review score is 1 or 2.
    """
    labels_df = (
        reviews.filter("review_score BETWEEN 1 AND 5")
        .groupBy("order_id")
        .agg(expr("int(min(review_score) <= 2) AS is_low"))
    )
    features_df = materialize(
        orders.filter("order_date IS NOT NULL")
        .join(labels_df, "order_id")
        .selectExpr(
            "order_id",
            "is_low",
            f"order_date <= DATE '{train_through}' AS known",
            *(f"coalesce(int({sql}), 0) AS {name}" for name, sql in FEATURES.items()),
        )
    )
    train_df = features_df.filter("known")
    positive_rate = train_df.agg(avg("is_low")).first()[0] or 0.0
    if 0 < positive_rate < 1:
        weighted_df = train_df.groupBy("is_low", *FEATURES).agg(
            count("*").alias("weight")
        )
        risk = fit_logistic(weighted_df, list(FEATURES), "is_low")
    else:
        risk = lit(positive_rate)
    return features_df.filter("NOT known").select(
        "order_id", "is_low", risk.alias("risk")
    )
