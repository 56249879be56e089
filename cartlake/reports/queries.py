"""Standalone report queries, computed directly from a directory of bronze tables."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.models.warehouse import Derived, TableReaderWithBronze
from cartlake.reports.catalog import REPORTS


def _run_report(spark: SparkSession, data_dir: str, report_name: str) -> DataFrame:
    tables = Derived.from_folder(spark, data_dir)
    return REPORTS[report_name].rows(TableReaderWithBronze(tables, tables.bronze))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with the previous month's revenue and a running total."""
    return _run_report(spark, data_dir, "revenue_trend")


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product categories by revenue."""
    return _run_report(spark, data_dir, "top_categories")


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by the customer's current state of residence."""
    return _run_report(spark, data_dir, "revenue_by_state")


def freight_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight as a share of revenue by product category."""
    return _run_report(spark, data_dir, "freight_share_by_category")


def sales_measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of sales measures over month, category and state."""
    return _run_report(spark, data_dir, "measure_cube")


def customer_repeat_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention, with cohorts defined by month of first purchase."""
    return _run_report(spark, data_dir, "repeat_cohorts")


def approx_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers by month, year and overall from daily HLL sketches."""
    return _run_report(spark, data_dir, "customer_counts")


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of person IDs linked by shared customer IDs across record versions."""
    return _run_report(spark, data_dir, "identity_groups")


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's payments against the gross amount of its items."""
    return _run_report(spark, data_dir, "payment_reconciliation")


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, missed shipping deadlines and review scores per seller."""
    return _run_report(spark, data_dir, "seller_scorecard")


def delivery_performance_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery times and late order counts by purchase month and destination state."""
    return _run_report(spark, data_dir, "delivery_performance")


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight cost by seller-to-customer distance, in 250 km bands."""
    return _run_report(spark, data_dir, "freight_by_distance")
