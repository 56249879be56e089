"""Entry points that build each model from a directory of bronze tables.

Each table is fully rebuilt, written to a scratch warehouse and read back.
"""

from pyspark.sql import DataFrame, SparkSession

from cartlake.models.silver import quarantine
from cartlake.models.staging import count_cast_failures, register_staging_views
from cartlake.models.warehouse import QUARANTINE, Derived, Warehouse
from cartlake.operators.stacking import union_with_label
from cartlake.schemas import SOURCES
from cartlake.sources.bronze import Bronze
from cartlake.storage.scratch import create_scratch_folder


def _write_and_read_table(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    table = Warehouse(create_scratch_folder(spark, "warehouse"))[name]
    table.overwrite(df)
    return table.read()


def _build_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _write_and_read_table(
        spark, name, Derived.from_folder(spark, data_dir).read(name)
    )


def staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the nine staging views and return their cast failure counts."""
    bronze = Bronze.in_folder(spark, data_dir)
    register_staging_views(bronze)
    return union_with_label(
        "table_name", {s: count_cast_failures(bronze.read(s), s) for s in SOURCES}
    )


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each order."""
    return _build_table(spark, data_dir, "silver_orders")


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each line item. Negative amounts are flagged, not dropped."""
    return _build_table(spark, data_dir, "silver_order_items")


def silver_quarantine_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table from stored silver line items with a negative or null amount."""
    return _write_and_read_table(
        spark, QUARANTINE, quarantine(silver_order_items(spark, data_dir))
    )


def silver_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each payment."""
    return _build_table(spark, data_dir, "silver_order_payments")


def silver_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each review."""
    return _build_table(spark, data_dir, "silver_order_reviews")


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each `customer_id`. The source assigns a new id per order."""
    return _build_table(spark, data_dir, "silver_customers")


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each product, with its English category name."""
    return _build_table(spark, data_dir, "silver_products")


def silver_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each seller."""
    return _build_table(spark, data_dir, "silver_sellers")


def silver_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one location per zip code prefix, chosen from its latest records."""
    return _build_table(spark, data_dir, "silver_geolocation")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: one row per unique customer, with the latest address."""
    return _build_table(spark, data_dir, "dim_customer")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: one row per product, with its reporting category."""
    return _build_table(spark, data_dir, "dim_product")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for the range of order dates."""
    return _build_table(spark, data_dir, "dim_date")


def fct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order item fact table: one row per valid line item."""
    return _build_table(spark, data_dir, "fct_order_items")


def fct_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, line items, revenue, freight, customers and cancellations by day."""
    return _build_table(spark, data_dir, "fct_daily_sales")
