"""Predict the freight cost of an order item from its package and route features."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, percentile_approx

from cartlake.learning.linear import fit_least_squares
from cartlake.operators.joins import skew_join
from cartlake.storage.scratch import materialize

PRODUCT_COLUMNS = (
    "product_id",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
SELLER_COLUMNS = ("seller_id", "seller_zip_code_prefix", "seller_state")
CUSTOMER_COLUMNS = ("customer_id", "customer_zip_code_prefix", "customer_state")

FEATURES = {
    "price": "price",
    "grams": "product_weight_g",
    "volume": "product_length_cm * product_height_cm * product_width_cm",
    "same_state": "seller_state = customer_state",
    "zip_gap": "abs(try_cast(seller_zip_code_prefix AS DOUBLE)"
    " - try_cast(customer_zip_code_prefix AS DOUBLE))",
}

# Clip values to these training quantiles, since some are off by orders of magnitude.
_CLIP_QUANTILES = (0.002, 0.998)
_REWEIGHT_ITERATIONS = 2


def _impute_and_clip(column: str, quantiles: list[float] | None) -> str:
    """Return SQL that imputes nulls with the training median and clips to the training bounds."""
    low, median, high = quantiles or (0.0, 0.0, 0.0)
    return f"least(greatest(coalesce({column}, {median!r}D), {low!r}D), {high!r}D)"


def expected_freight(
    order_items: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    train_through: date,
) -> DataFrame:
    """Train on order items through `train_through` and predict `expected_freight` for later ones.

    The linear model is fitted with iteratively reweighted least squares. Downweighting large
    residuals moves the fit from the mean towards the median, which is robust to outliers.
    """
    enriched_df = order_items.filter("order_date IS NOT NULL")
    enriched_df = skew_join(
        enriched_df, products.select(*PRODUCT_COLUMNS), "product_id"
    )
    enriched_df = skew_join(enriched_df, sellers.select(*SELLER_COLUMNS), "seller_id")
    enriched_df = skew_join(
        enriched_df, customers.select(*CUSTOMER_COLUMNS), "customer_id"
    )
    features_df = materialize(
        enriched_df.selectExpr(
            "order_item_key",
            "freight_value",
            f"order_date <= DATE '{train_through}' AS known",
            *(
                f"if(abs(double({sql})) < double('Infinity'), double({sql}), NULL) AS {name}"
                for name, sql in FEATURES.items()
            ),
        )
    )
    probabilities = [_CLIP_QUANTILES[0], 0.5, _CLIP_QUANTILES[1]]
    columns = ("freight_value", *FEATURES)
    quantile_exprs = (
        percentile_approx(c, probabilities, 2000).alias(c) for c in columns
    )
    quantiles = features_df.filter("known").agg(*quantile_exprs).first()
    prepared_df = features_df.withColumns(
        {
            "label": expr(_impute_and_clip("freight_value", quantiles.freight_value)),
            **{
                name: expr(_impute_and_clip(name, quantiles[name])) for name in FEATURES
            },
        }
    )

    prediction, weight = lit(0.0), lit(1.0)
    if quantiles.freight_value:
        for _ in range(1 + _REWEIGHT_ITERATIONS):
            train_df = prepared_df.filter("known").withColumn("weight", weight)
            prediction = fit_least_squares(train_df, list(FEATURES), "label")
            weight = 1 / greatest(F.abs(col("label") - prediction), lit(1.0))
    return prepared_df.filter("NOT known").select(
        "order_item_key",
        "freight_value",
        greatest(prediction, lit(0.0)).alias("expected_freight"),
    )
