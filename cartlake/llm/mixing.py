"""Mix sources to target weights using deterministic hash-based sampling.

Each document gets a sampling hash. A source is repeated in full as many times as fits its target,
and documents that hash below the source's threshold are included once more. The threshold is found
from histograms of word counts per hash bucket, refining only the bucket that exhausts the budget.
Texts are never sorted, and the mix for a smaller budget is a subset of the mix for a larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cartlake.operators.joins import skew_join
from cartlake.storage.files import Folder
from cartlake.storage.scratch import materialize, temporary_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SAMPLING_HASH_BITS = 60
BUCKET_BITS = 10


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _sampling_hash(seed: int) -> Column:
    digest = xxhash64(lit(seed), "doc_id", "text")
    return shiftrightunsigned(digest, 64 - SAMPLING_HASH_BITS).alias("draw")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(weight) for weight in weights])[source_idx % len(weights)]
    return docs.select("source").distinct().withColumn("weight", weight)


def _allocate_budgets(
    doc_sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Allocate each budget by weight, redistributing any excess over a source's cap.

    Uses water-filling: sources saturate in order of cap per unit weight. Each source gives a
    candidate level (words per unit weight) by assuming that all preceding sources are saturated.
    The actual level is the maximum of these candidates.
    """
    weights = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.sum("weight").alias("weight"))
    )
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    budget_fractions = lit(sorted({float(budget) for budget in budgets}))
    sources = sources.join(weights, "origin", "left").select(
        "origin",
        "source_size",
        coalesce(col("weight").cast("double"), lit(0.0)).alias("weight"),
        (col("source_size") * float(max_repeats)).alias("cap"),
        explode(budget_fractions).alias("budget"),
    )
    budget_window = Window.partitionBy("budget")
    fill_window = budget_window.orderBy(
        try_divide("cap", "weight").asc_nulls_last(), "origin"
    )
    saturated_size = F.sum("cap").over(fill_window) - col("cap")
    remaining_weight = (
        F.sum("weight").over(budget_window)
        - F.sum("weight").over(fill_window)
        + col("weight")
    )
    remaining_budget = (
        col("budget") * F.sum("source_size").over(budget_window) - saturated_size
    )
    levels = sources.withColumn(
        "level", when(col("weight") > 0, remaining_budget / remaining_weight)
    )
    allocation = coalesce(F.max("level").over(budget_window), lit(0.0)) * col("weight")
    targets = levels.withColumn("target", least("cap", allocation))
    passes_expr = "coalesce(floor(try_divide(target, source_size)), 0) AS passes"
    return targets.selectExpr("origin", "budget", "source_size", "target", passes_expr)


def _boundary_buckets(candidates: DataFrame) -> DataFrame:
    """Find the `bucket` where the cumulative size exceeds `need`, for each source and budget.

    The returned `need` is the amount remaining at the start of that bucket.
    """
    histogram = candidates.groupBy("origin", "budget", "need", "bucket").agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )
    running_total = F.sum("words").over(
        Window.partitionBy("origin", "budget").orderBy("bucket")
    )
    residuals = histogram.withColumn("need", col("need") - running_total + col("words"))
    return residuals.filter("0 <= need AND need < words")


def _find_sampling_thresholds(
    doc_sizes: DataFrame, targets: DataFrame, temp_dir: Folder
) -> DataFrame:
    """Find sampling thresholds by refining boundary buckets until each holds one hash value.

    Documents with that hash are included if at least half of their total size fits the target.
    """
    residuals = targets.selectExpr(
        "origin", "budget", "floor(target) - passes * source_size AS need"
    ).filter("need > 0")
    candidates = skew_join(
        doc_sizes.select("origin", "draw", "size"), residuals, "origin", "inner"
    )
    resolved = []
    for shift in range(SAMPLING_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        candidates = candidates.withColumn("bucket", shiftright("draw", shift))
        boundaries = materialize(_boundary_buckets(candidates), temp_dir)
        resolved.append(boundaries.filter("low = high"))
        unresolved = boundaries.filter("low < high").select(
            "origin", "budget", "bucket", "need"
        )
        if unresolved.isEmpty():
            break
        candidates = materialize(
            candidates.drop("need").join(unresolved, ["origin", "budget", "bucket"]),
            temp_dir,
        )
    return reduce(DataFrame.union, resolved).selectExpr(
        "origin", "budget", "low + if(2 * need >= words, 1, 0) AS threshold"
    )


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Build a sampling plan with one row per source and budget.

    The plan is materialized so that Spark can broadcast it when it is small enough.
    """
    with temporary_folder(doc_sizes.sparkSession, "mix") as temp_dir:
        targets = materialize(
            _allocate_budgets(doc_sizes, weights, budgets, max_repeats), temp_dir
        )
        thresholds = _find_sampling_thresholds(doc_sizes, targets, temp_dir)
        return materialize(targets.join(thresholds, ["origin", "budget"], "left"))


def _materialize_doc_sizes(
    docs: DataFrame, size: Column | None, seed: int
) -> DataFrame:
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    return materialize(
        docs.select(
            "doc_id", _source_join_key(), _sampling_hash(seed), size.alias("size")
        )
    )


def _copy_count() -> Column:
    return expr("passes + if(draw < threshold, 1, 0)")


def compute_mix_allocations(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of `copies` and words (`taken`) sampled for each row and `budget`.

    `weights` holds (`source`, `weight`) rows; sources without a weight are excluded from the mix.
    A budget is a fraction of the total corpus size, measured in words unless `size` is given. Each
    source's `target` is capped at `max_repeats` times its `source_size`, and its sampled size is
    within about half a document of the target.

    Null text has size 0, and a null source is treated as a regular source. Rows with the same ID
    and text share a hash and are sampled identically. Other columns are ignored. The result is
    deterministic.
    """
    doc_sizes = _materialize_doc_sizes(docs, size, seed)
    docs_with_plan = skew_join(
        doc_sizes,
        _build_sampling_plan(doc_sizes, weights, budgets, max_repeats),
        "origin",
    )
    return docs_with_plan.withColumn("copies", _copy_count()).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "origin.source",
        "copies",
        "budget",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row by its copy count from `compute_mix_allocations`, keeping all columns."""
    plan = _build_sampling_plan(
        _materialize_doc_sizes(docs, size, seed), weights, [budget], max_repeats
    )
    keyed_docs = docs.select(
        _source_join_key(), _sampling_hash(seed), struct("*").alias("row")
    )
    repeats = explode(array_repeat(lit(True), _copy_count().cast("int")))
    return skew_join(keyed_docs, plan, "origin").select("row", repeats).select("row.*")
