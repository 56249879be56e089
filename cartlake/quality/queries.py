"""Query entry points that run data quality checks on a folder of bronze tables.

Checks on a few tables derive only the columns they need. Key checks and full suites run on a
temporary warehouse, so each bronze table is read only once.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartlake.lakehouse import Lakehouse
from cartlake.models.gold import LINE_COLUMNS
from cartlake.models.warehouse import Derived, TableReaderWithBronze
from cartlake.operators.stacking import union_with_label, union_all
from cartlake.plans.build import build
from cartlake.plans.history import BACKFILL_CUTOFF, build_full_warehouse
from cartlake.quality import offenders, profile, suite
from cartlake.quality.checks import Fresh, RowCountBetween, Unique
from cartlake.quality.contracts import ROW_COUNTS, table_contracts, verify_contracts
from cartlake.quality.declarations import load_checks, save_checks
from cartlake.quality.runner import findings, run_checks, get_input_tables
from cartlake.session import create_local_dataframe
from cartlake.sources.bronze import Bronze

_BRONZE_UNIQUE_CHECKS = (
    Unique("bronze_orders", "order_id"),
    Unique("bronze_order_reviews", "review_id"),
    Unique("bronze_customers", "customer_id"),
    Unique("bronze_geolocation", "geolocation_zip_code_prefix"),
)

# Evaluation times: during an ingestion outage, shortly after the last load, and long after it.
RECENCY_CHECK_TIMES = (datetime(2018, 9, 15), suite.CHECKED_AT, datetime(2018, 11, 1))

_AMOUNT_COLUMNS = ("price", "freight_value", "payment_value", "product_weight_g")


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks on a fully built warehouse and return each check's tag and outcome."""
    warehouse = build_full_warehouse(spark, data_dir)
    return (
        run_checks(warehouse, suite.build_checks(suite.CHECKED_AT))
        .announce()
        .frame(spark)
    )


def quality_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of the rows that fail each check on a fully built warehouse."""
    warehouse = build_full_warehouse(spark, data_dir)
    report = run_checks(warehouse, suite.build_checks(suite.CHECKED_AT))
    return offenders.failing_rows(warehouse, report.failed)


def verify_table_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the row counts and freshness of the stored tables against their contracts."""
    contracts = table_contracts(suite.CHECKED_AT)
    warehouse = build_full_warehouse(spark, data_dir, *get_input_tables(contracts))
    return create_local_dataframe(
        spark,
        [
            (o.check.table, o.check.name, o.findings.get("measured"), o.passed)
            for o in verify_contracts(warehouse, contracts).outcomes
        ],
        "table_name STRING, check_name STRING, measured DOUBLE, passed BOOLEAN",
    )


def verify_check_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two sets of JSON checks: the standard set and one calibrated on an earlier snapshot."""
    lake = Lakehouse.scratch(spark)
    bronze = Bronze.in_folder(spark, data_dir)
    rows = []
    build(lake, bronze.as_of(BACKFILL_CUTOFF), full=True)
    standard_checks = [*suite.build_checks(), *table_contracts()]
    save_checks(lake.root / "standard", standard_checks)
    save_checks(
        lake.root / "measured",
        profile.calibrate_bounds(lake.warehouse, standard_checks),
    )
    build(lake, bronze, full=True)
    for check_set in ("standard", "measured"):
        loaded_checks = load_checks(lake.root / check_set, suite.CHECKED_AT)
        for outcome in verify_contracts(lake.warehouse, loaded_checks).outcomes:
            check = outcome.check
            column = "" if isinstance(check, Fresh) else check.column
            name = "table_size" if isinstance(check, RowCountBetween) else check.name
            bounds = (getattr(check, attr, None) for attr in ("low", "high"))
            rows.append((check_set, check.table, column, name, *bounds, outcome.passed))
    schema = """
        check_set STRING, table_name STRING, column_name STRING, check_name STRING,
        lower_bound DOUBLE, upper_bound DOUBLE, passed BOOLEAN
    """
    return create_local_dataframe(spark, rows, schema)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates in the silver and gold keys, and in four bronze keys for comparison."""
    warehouse = build_full_warehouse(
        spark, data_dir, *get_input_tables(suite.UNIQUE_CHECKS)
    )
    tables = TableReaderWithBronze(warehouse, Bronze.in_folder(spark, data_dir))
    return findings(tables, [*suite.UNIQUE_CHECKS, *_BRONZE_UNIQUE_CHECKS]).drop(
        "check_name"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the required silver and gold columns."""
    return findings(Derived.from_folder(spark, data_dir), suite.NOT_NULL_CHECKS).drop(
        "check_name"
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows for each foreign key in the silver and gold tables."""
    warehouse = build_full_warehouse(
        spark, data_dir, *get_input_tables(suite.RELATIONSHIP_CHECKS)
    )
    return findings(warehouse, suite.RELATIONSHIP_CHECKS).drop("check_name")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid statuses, payment types and states, with their row counts."""
    tables = Derived.from_folder(spark, data_dir)
    return union_all(
        offenders.count_invalid_values(tables, check)
        for check in suite.ACCEPTED_VALUES_CHECKS
    )


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows below and above the bounds of each checked numeric column."""
    return findings(Derived.from_folder(spark, data_dir), suite.RANGE_CHECKS).drop(
        "check_name"
    )


def check_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the mean review score is within bounds and orders have more than one status."""
    results_df = findings(
        Derived.from_folder(spark, data_dir), suite.DISTRIBUTION_CHECKS
    )
    return results_df.select(
        "check_name", "table_name", "column_name", "measured", "passed"
    )


def check_recent_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that orders arrived in the week before each of `RECENCY_CHECK_TIMES`."""
    checks = [suite.order_recency_check(as_of) for as_of in RECENCY_CHECK_TIMES]
    results_df = findings(Derived.from_folder(spark, data_dir), checks)
    return results_df.select("as_of", "newest_arrival", "recent_rows", "passed")


def check_fact_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile `fct_order_items` with non-quarantined silver items, counting gaps by cause."""
    tables = Derived.from_folder(spark, data_dir)
    return profile.reconcile_fact_row_count(
        tables.read("silver_order_items", *LINE_COLUMNS, "is_quarantined"),
        tables.read("silver_orders", "order_id"),
        tables.read("fct_order_items"),
    )


def check_delivery_after_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose delivery timestamp precedes their purchase timestamp."""
    timestamp_columns = ("order_purchase_timestamp", "order_delivered_customer_date")
    rule = suite.DELIVERY_AFTER_PURCHASE_RULE
    tables = Derived.from_folder(spark, data_dir)
    return tables.read(
        rule.table, "order_id", "order_status", *timestamp_columns
    ).filter(rule.offends)


def check_expression_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that violate each business rule."""
    tables = Derived.from_folder(spark, data_dir)
    return offenders.find_rule_violations(tables, suite.ORDER_RULES, key="order_id")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, min, max and mean for every column that has a range check."""
    return profile.profile_columns(
        Derived.from_folder(spark, data_dir), suite.RANGE_CHECKS
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the amounts to assess their bounds' headroom."""
    checks = [check for check in suite.RANGE_CHECKS if check.column in _AMOUNT_COLUMNS]
    tables = Derived.from_folder(spark, data_dir)
    quantiles_df = profile.estimate_quantiles(
        tables, checks, permilles=(500, 900, 990, 999)
    )
    return quantiles_df.select("column_name", "permille", "value_count", "approx_value")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which sellers, products and zip prefixes exceed 1% of their bronze table's rows."""
    bronze = Bronze.in_folder(spark, data_dir)
    items_df = bronze.read("order_items")
    geolocation_df = bronze.read("geolocation")
    dfs_by_column = {
        "seller_id": items_df,
        "product_id": items_df,
        "geolocation_zip_code_prefix": geolocation_df,
    }
    return union_with_label(
        "column_name",
        {c: profile.find_hot_keys(df, c) for c, df in dfs_by_column.items()},
    )


def propose_check_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose new range, mean and row count bounds, and evaluate the warehouse against them."""
    checks = [*suite.RANGE_CHECKS, suite.MEAN_SCORE_CHECK, *ROW_COUNTS]
    warehouse = build_full_warehouse(spark, data_dir, *get_input_tables(checks))
    proposals = profile.propose_bounds(warehouse, checks)
    report = run_checks(warehouse, [proposal.proposed for proposal in proposals])
    rows = [
        (
            *(p.current.table, p.current.column, p.current.name),
            *(p.measured_low, p.measured_high),
            *(p.current.low, p.current.high),
            *(p.proposed.low, p.proposed.high),
            *(outcome.findings.get("below_rows"), outcome.findings.get("above_rows")),
        )
        for p, outcome in zip(proposals, report.outcomes, strict=True)
    ]
    schema = """
        table_name STRING, column_name STRING, check_name STRING,
        measured_low DOUBLE, measured_high DOUBLE,
        current_low DOUBLE, current_high DOUBLE,
        proposed_low DOUBLE, proposed_high DOUBLE,
        rows_below_proposal BIGINT, rows_above_proposal BIGINT
    """
    return create_local_dataframe(spark, rows, schema)
