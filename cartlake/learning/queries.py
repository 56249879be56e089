"""Query entry points that train each model on the backfilled history and score later data."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.learning import freight
from cartlake.learning.reviews import predict_low_review_risk
from cartlake.learning.volume import predict_order_volume
from cartlake.models.warehouse import Derived
from cartlake.schemas import DEFAULT_CUTOFF


def expected_freight_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted freight for each order item after the cutoff."""
    tables = Derived.from_folder(spark, data_dir)
    return freight.expected_freight(
        tables.read("fct_order_items"),
        tables.read("silver_products", *freight.PRODUCT_COLUMNS),
        tables.read("silver_sellers", *freight.SELLER_COLUMNS),
        tables.read("silver_customers", *freight.CUSTOMER_COLUMNS),
        train_through=DEFAULT_CUTOFF,
    )


def low_review_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the low-review risk and actual outcome for each reviewed order after the cutoff."""
    tables = Derived.from_folder(spark, data_dir)
    return predict_low_review_risk(
        tables.read("silver_orders"),
        tables.read("silver_order_reviews", "order_id", "review_score"),
        train_through=DEFAULT_CUTOFF,
    )
