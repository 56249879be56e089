"""Customer reports: cohort retention, approximate distinct counts and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    months_between,
    trunc,
)

from cartlake.models.measures import measure_columns
from cartlake.operators.components import connected_components
from cartlake.operators.joins import skew_join
from cartlake.storage.scratch import materialize, temporary_folder

PERSON_KEY = "customer_unique_id"

# 2^14 registers give a standard error of 0.8% and use at most 16 KB per sketch.
HLL_LG_CONFIG_K = 14


def repeat_cohorts(sales_lines: DataFrame) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by month of first purchase."""
    valid_lines = sales_lines.filter(
        "customer_sk IS NOT NULL AND order_date IS NOT NULL"
    )
    # One row per customer and month keeps window partitions small, even for high-volume customers.
    monthly_totals = valid_lines.groupBy(
        "customer_sk", trunc("order_date", "month").alias("month")
    ).agg(*measure_columns("order_count", "revenue"))
    with_cohort = monthly_totals.selectExpr(
        "*", "min(month) OVER (PARTITION BY customer_sk) AS cohort_month"
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohorts = with_cohort.groupBy("cohort_month", months_since).agg(
        count("*").alias("customer_count"),
        F.sum("order_count").alias("order_count"),
        F.sum("revenue").alias("revenue"),
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("customer_count").over(cohort_window)
    return cohorts.withColumn("retention", col("customer_count") / cohort_size)


def build_daily_sketches(sales_lines: DataFrame) -> DataFrame:
    """Build daily item counts and mergeable HyperLogLog sketches of orders and customers."""
    return (
        sales_lines.filter("order_date IS NOT NULL")
        .groupBy("order_date")
        .agg(
            *measure_columns("order_item_count"),
            hll_sketch_agg("order_id", HLL_LG_CONFIG_K).alias("orders"),
            hll_sketch_agg("customer_sk", HLL_LG_CONFIG_K).alias("customers"),
        )
    )


def estimate_period_counts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct orders and customers by month, year and overall."""
    periods_sql = "array(date_format(order_date, 'yyyy-MM'), date_format(order_date, 'yyyy'), 'all')"
    return (
        sketches.selectExpr("*", f"explode({periods_sql}) AS period")
        .groupBy("period")
        .agg(
            F.sum("order_item_count").alias("order_item_count"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def _assign_identity_groups(id_pairs: DataFrame) -> DataFrame:
    """Return each person's `group_id` and the count of customer IDs assigned to them (`owned`)."""
    # Link persons who share a customer ID to their minimum person ID to avoid all-pairs edges.
    owners = id_pairs.groupBy("customer_id").agg(
        F.min(PERSON_KEY).alias("owner"), count("*").alias("n")
    )
    edges = skew_join(id_pairs, owners.filter("n > 1"), "customer_id", "inner").select(
        PERSON_KEY, "owner"
    )
    components = connected_components(edges).toDF(PERSON_KEY, "component")

    # Attribute each customer ID to its owner only, to avoid double counting.
    ownership_flags = id_pairs.selectExpr(PERSON_KEY, "0 AS owned").union(
        owners.selectExpr("owner", "1")
    )
    owned_counts = ownership_flags.groupBy(PERSON_KEY).agg(
        F.sum("owned").alias("owned")
    )
    return skew_join(owned_counts, components, PERSON_KEY).selectExpr(
        PERSON_KEY, f"coalesce(component, {PERSON_KEY}) AS group_id", "owned"
    )


def identity_groups(customer_versions: DataFrame) -> DataFrame:
    """Group person IDs that are linked by a shared customer ID, directly or transitively.

    Requires all versions of the customer records, as silver keeps only one person per customer ID.
    """
    id_pairs = customer_versions.select("customer_id", PERSON_KEY).dropna().distinct()
    with temporary_folder(id_pairs.sparkSession, "identities") as temp_dir:
        members = materialize(_assign_identity_groups(materialize(id_pairs, temp_dir)))
    group_totals = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("owned").alias("customer_id_count")
    )
    return skew_join(members.drop("owned"), group_totals, "group_id", "inner")
