"""Profile the data so that check bounds can be derived from observed values."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    percentile_approx,
)

from cartlake.models.warehouse import TableReader, read_referenced_columns
from cartlake.operators.joins import skew_join
from cartlake.operators.stacking import union_with_label, union_all
from cartlake.quality.checks import Check, InRange, MeanBetween, RowCountBetween
from cartlake.quality.runner import run_checks
from cartlake.quality.suite import NOT_QUARANTINED
from cartlake.session import run_in_parallel, create_local_dataframe

# Limits the rank error of an approximate quantile to 1/10,000 of the row count.
QUANTILE_ACCURACY = 10_000

# Per-task sketches are first merged into this many groups, so no single task merges them all.
SKETCH_GROUPS = 512

# The quantiles, in permille, that define a column's central range. The minimum and maximum are
# unsuitable because they are the outliers that a range check is meant to catch.
CENTRAL_RANGE_PERMILLES = (5, 995)
RANGE_HEADROOM = 1.0
MEAN_HEADROOM = 0.15
ROW_COUNT_HEADROOM = 0.2


def _select_checked_values(tables: TableReader, checks: Iterable[InRange]) -> DataFrame:
    """Unpivot to one `value` per row and check, null where the check's filter does not match."""
    unpivoted_dfs = {}
    for table, table_checks in groupby(
        sorted(checks, key=lambda c: c.table), lambda c: c.table
    ):
        pairs = [
            f"'{c.column}', double(if({c.where}, {c.column}, NULL))"
            for c in table_checks
        ]
        stack_expr = f"stack({len(pairs)}, {', '.join(pairs)}) AS (column_name, value)"
        unpivoted_dfs[table] = read_referenced_columns(
            tables, table, [stack_expr]
        ).selectExpr(stack_expr)
    return union_with_label("table_name", unpivoted_dfs)


def profile_columns(tables: TableReader, checks: Sequence[InRange]) -> DataFrame:
    """Compute exact counts, min, max and mean of the checked columns, ignoring check filters."""
    values_df = _select_checked_values(
        tables, [replace(check, where="true") for check in checks]
    )
    # Add a placeholder row per column so that columns of empty tables appear in the result.
    columns = [(check.table, check.column) for check in checks]
    placeholders_df = create_local_dataframe(
        tables.spark, columns, "table_name STRING, column_name STRING"
    )
    combined_df = union_all(
        [values_df.selectExpr("*", "true AS stored"), placeholders_df]
    )
    return combined_df.groupBy("table_name", "column_name").agg(
        count("stored").alias("row_count"),
        expr("count(stored) - count(value) AS null_count"),
        count_distinct("value").alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
    )


def estimate_quantiles(
    tables: TableReader, checks: Iterable[InRange], permilles: Sequence[int]
) -> DataFrame:
    """Compute approximate quantiles of the checked values using mergeable sketches."""
    probabilities = [permille / 1000 for permille in permilles]
    quantiles_df = (
        _select_checked_values(tables, checks)
        .groupBy("table_name", "column_name")
        .agg(
            count("value").alias("value_count"),
            percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "approx_value"
            ),
        )
    )
    pairs = arrays_zip(lit(list(permilles)).alias("permille"), "approx_value")
    return quantiles_df.select(
        "table_name", "column_name", "value_count", inline(pairs)
    )


def find_hot_keys(df: DataFrame, column: str, min_fraction: float = 0.01) -> DataFrame:
    """Find every value that accounts for more than `min_fraction` of a column's non-null rows.

    Less frequent values may be included, but none below half of `min_fraction`.
    A frequent-items sketch finds them in one pass, without shuffling by key.
    """
    threshold = 0.75 * min_fraction
    # At most 1 / threshold values can reach the threshold, and a sketch that tracks
    # 30 / min_fraction values estimates each frequency to within a tenth of `min_fraction`.
    top_k = math.ceil(1 / threshold)
    max_tracked = math.ceil(30 / min_fraction)
    sketches_df = (
        df.dropna(subset=column)
        .selectExpr(column, f"spark_partition_id() % {SKETCH_GROUPS} AS task_group")
        .groupBy("task_group")
        .agg(
            expr(f"approx_top_k_accumulate({column}, {max_tracked}) AS sketch"),
            count("*").alias("rows"),
        )
    )
    # Group by a constant because Spark fails when combining an empty set of sketches.
    summary_df = sketches_df.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k}) AS top"
        ),
        F.sum("rows").alias("total"),
    )
    candidates_df = summary_df.selectExpr("inline(top)", "total").filter(
        f"count >= {threshold} * total"
    )
    return candidates_df.toDF("key_value", "approx_rows", "total_rows")


def reconcile_fact_row_count(
    items_df: DataFrame, orders_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Return a one-row reconciliation of non-quarantined silver items against the fact table."""
    item_counts_df = (
        items_df.filter(NOT_QUARANTINED)
        .groupBy("order_id")
        .agg(
            count("*").alias("unflagged"), expr("count(price, freight_value) AS priced")
        )
    )
    silver_df = skew_join(
        item_counts_df, orders_df.selectExpr("order_id", "true AS known"), "order_id"
    )
    totals_df = union_all(
        [silver_df, fact_df.selectExpr("count(1) AS in_fact")]
    ).selectExpr(
        "sum(in_fact) AS fact_rows",
        "coalesce(sum(unflagged), 0) AS unflagged_rows",
        "coalesce(sum(unflagged - priced), 0) AS null_amount_rows",
        "coalesce(sum(if(known, 0, priced)), 0) AS orderless_rows",
    )
    return totals_df.selectExpr("*", "fact_rows = unflagged_rows AS passed")


@dataclass(frozen=True)
class BoundsProposal:
    """The current check, its measured range, and a copy of the check with proposed bounds."""

    current: Check
    measured_low: float
    measured_high: float
    proposed: Check


def _round_outward(value: float, round_fn) -> float:
    """Round to two significant digits with `math.floor` or `math.ceil`."""
    if value == 0:
        return 0.0
    decimals = 1 - math.floor(math.log10(abs(value)))
    return round(round_fn(round(value * 10.0**decimals, 9)) / 10.0**decimals, decimals)


def _build_proposal(
    check: Check, low: float, high: float, margin: float
) -> BoundsProposal:
    lower_bound = low - margin if low < 0 else max(low - margin, 0)
    bounds = {
        "low": _round_outward(lower_bound, math.floor),
        "high": _round_outward(high + margin, math.ceil),
    }
    return BoundsProposal(check, low, high, replace(check, **bounds))


def propose_bounds(
    tables: TableReader, checks: Sequence[InRange | MeanBetween | RowCountBetween]
) -> list[BoundsProposal]:
    """Propose check bounds from the current data, adding headroom and rounding outward.

    For range checks, the central range is extended by its own width on each side, and clamped
    at zero if it has no negative values. Checks with no data are skipped.
    """
    range_checks = [check for check in checks if isinstance(check, InRange)]
    quantiles = (
        estimate_quantiles(tables, range_checks, CENTRAL_RANGE_PERMILLES).collect()
        if range_checks
        else []
    )
    proposals = []
    for check in range_checks:
        column = (check.table, check.column)
        if central_range := [
            q.approx_value for q in quantiles if (q.table_name, q.column_name) == column
        ]:
            low, high = min(central_range), max(central_range)
            proposals.append(
                _build_proposal(check, low, high, RANGE_HEADROOM * (high - low))
            )

    for outcome in run_checks(
        tables, [check for check in checks if check not in range_checks]
    ).outcomes:
        if (measured := outcome.findings.get("measured")) is not None:
            check = outcome.check
            headroom = (
                MEAN_HEADROOM if isinstance(check, MeanBetween) else ROW_COUNT_HEADROOM
            )
            proposals.append(
                _build_proposal(check, measured, measured, headroom * abs(measured))
            )
    return proposals


def calibrate_bounds(
    tables: TableReader, checks: Sequence[Check], margin: float = 0.25
) -> list[Check]:
    """Return the checks with range and row count bounds set from the current min, max and count.

    Each bound is widened by `margin` times its absolute value. A range check with no values
    becomes unbounded. Unlike with `propose_bounds`, every existing row passes.
    """

    def calibrate_check(check: Check) -> Check:
        if isinstance(check, InRange):
            min_max_exprs = (f"double({agg}({check.column}))" for agg in ("min", "max"))
            low, high = (
                tables.read(check.table)
                .filter(check.where)
                .selectExpr(*min_max_exprs)
                .first()
            )
        elif isinstance(check, RowCountBetween):
            low = high = tables.read(check.table).count()
        else:
            return check
        if low is None:
            return replace(check, low=None, high=None)
        return replace(
            check, low=low - margin * abs(low), high=high + margin * abs(high)
        )

    return run_in_parallel(tables.spark, calibrate_check, checks)
