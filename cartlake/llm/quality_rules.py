"""Apply document quality rules and reject hosts with high failure rates.

Each host's failure rate is shrunk towards the corpus rate using a beta prior fitted to all hosts.
This keeps a small host from being rejected for a few bad pages, while a large host's rate is
dominated by its own data.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    try_divide,
)

from cartlake.llm.batches import map_slices
from cartlake.operators.joins import skew_join
from cartlake.storage.scratch import materialize

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL_PATTERN = "[#*$%&|<>]"
WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
WINDOW_WORDS = 5

# SQL predicates over the measures. A base rule rejects the document; a host rule only counts
# towards its host's failure rate.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
HOST_RULES = {
    "symbol_heavy": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines >= 3 AND 50 * n_dup_lines > n_words",
    "odd_words": "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
}

# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 10_000.0)
CREDIBLE_Z_SCORE = 2.0


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _in_repeated_window(words: pa.Array, word_rows: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to an n-gram repeated within the same text."""
    if len(words) < WINDOW_WORDS:
        return np.zeros(len(words), bool)
    # Encode each word with its row index so that words never match across texts. This also makes
    # every window that spans two texts unique.
    codes = _dictionary_encode(pa.array(word_rows << 32 | _dictionary_encode(words)))
    windows = np.ascontiguousarray(sliding_window_view(codes, WINDOW_WORDS))
    dtype = pa.binary(windows.itemsize * WINDOW_WORDS)
    window_ids = _dictionary_encode(
        pa.Array.from_buffers(dtype, len(windows), [None, pa.py_buffer(windows)])
    )
    return np.convolve(
        np.bincount(window_ids)[window_ids] > 1, np.ones(WINDOW_WORDS, bool)
    )


def _compute_measures(texts: pa.Array) -> pa.Array:
    def count_per_row(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)).astype(np.int64)

    split = pc.ascii_split_whitespace(texts)
    lengths = pc.utf8_length(split.flatten()).to_numpy()
    words = split.flatten().filter(lengths > 0)
    word_rows = pc.list_parent_indices(split).to_numpy()[lengths > 0]

    split = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(split.flatten(), WORD_CHAR_PATTERN)
    line_rows = pc.list_parent_indices(split).filter(has_word).to_numpy()
    distinct_lines = np.unique(
        line_rows << 32 | _dictionary_encode(split.flatten().filter(has_word))
    )

    columns = [
        count_per_row(word_rows),
        count_per_row(word_rows, lengths[lengths > 0]),
        pc.count_substring_regex(texts, SYMBOL_PATTERN).cast(pa.int64()),
        count_per_row(line_rows) - count_per_row(distinct_lines >> 32),
        count_per_row(word_rows[_in_repeated_window(words, word_rows)]),
    ]
    return pa.StructArray.from_arrays(columns, MEASURES)


def text_measures(text: Column | str) -> Column:
    """Return a struct of counts over the full text, all 0 for null or empty input.

    `n_words` and `word_chars` count the words, split on ASCII whitespace, and their code points.
    `n_symbols` counts markup characters, `n_dup_lines` the non-blank lines that duplicate an
    earlier line, and `n_repeat_words` the words in 5-grams that occur more than once.
    """
    fields = ", ".join(f"{name}: long" for name in MEASURES)
    return map_slices(text, f"struct<{fields}>", _compute_measures)


def _any_rule_sql(rules: Mapping[str, str]) -> str:
    return " OR ".join(f"({condition})" for condition in rules.values())


def _fit_beta_priors(counts_df: DataFrame) -> DataFrame:
    """Estimate the mean and strength of each rule's prior using Kleinman's method of moments."""
    rate_sql = "sum(failures) / sum(documents)"
    rule_stats_df = counts_df.groupBy("rule").agg(
        count("*").alias("hosts"),
        expr(f"{rate_sql} AS prior_rate"),
        expr(
            f"sum(pow(failures, 2) / documents) - {rate_sql} * sum(failures) AS spread"
        ),
        expr("sum(documents) - sum(pow(documents, 2)) / sum(documents) AS weight"),
    )
    bernoulli_var = expr("prior_rate * (1 - prior_rate)")
    overdispersion = greatest(
        col("spread") - bernoulli_var * expr("hosts - 1"), lit(0.0)
    )
    strength = (
        try_divide(
            bernoulli_var * expr("nullif(weight - hosts + 1, 0)"), overdispersion
        )
        - 1
    )
    min_strength, max_strength = map(lit, PRIOR_STRENGTH_BOUNDS)
    clamped_strength = greatest(least(strength, max_strength), min_strength)
    return rule_stats_df.select(
        "rule", "prior_rate", clamped_strength.alias("prior_strength")
    )


def host_failure_rates(measures_df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return the counts and shrunk failure `rate` per non-null `host` and rule, including `any`.

    `least_rate` is the lower bound of the rate's credible interval.
    """
    rules = {**rules, "any": _any_rule_sql(rules)}
    failures = [
        count_if(expr(condition)).alias(name) for name, condition in rules.items()
    ]
    by_host = measures_df.filter("host IS NOT NULL").groupBy("host")
    counts_df = by_host.agg(count("*").alias("documents"), *failures).unpivot(
        ["host", "documents"], list(rules), "rule", "failures"
    )
    # Broadcast the priors, which have only one row per rule.
    rates_df = counts_df.join(
        broadcast(_fit_beta_priors(counts_df)), "rule"
    ).withColumn(
        "rate",
        expr("(failures + prior_strength * prior_rate) / (documents + prior_strength)"),
    )
    stddev = expr("sqrt(rate * (1 - rate) / (documents + prior_strength + 1))")
    return rates_df.withColumn("least_rate", col("rate") - CREDIBLE_Z_SCORE * stddev)


def apply_quality_rules(
    docs_df: DataFrame,
    host: Column | str = "source",
    max_failure_rate: float = 0.5,
    host_rules: Mapping[str, str] = HOST_RULES,
) -> DataFrame:
    """Return each row's `doc_id`, measures, `base_failed`, `kept` and the result for its `host`.

    A host is rejected if its shrunk rate for any rule exceeds `max_failure_rate` and its credible
    interval lies above the corpus rate. A document is kept unless it fails a base rule or its host
    is rejected. Null text is treated as empty, so it is too short. Only the base rules apply to
    documents with a null host. Duplicate rows are counted separately and preserved. Other columns
    are ignored.
    """
    measures_df = materialize(
        docs_df.select("doc_id", host, text_measures("text"))
        .toDF("doc_id", "host", "measures")
        .select("doc_id", "host", "measures.*")
    )
    rate_too_high = (col("rate") > max_failure_rate) & expr("least_rate > prior_rate")
    hosts_df = (
        host_failure_rates(measures_df, {**BASE_RULES, **host_rules})
        .groupBy("host")
        .agg(
            expr("max(if(rule = 'any', rate, NULL)) AS host_failure_rate"),
            bool_or(rate_too_high).alias("rejected"),
        )
    )
    flagged_df = skew_join(measures_df, materialize(hosts_df), "host").withColumns(
        {
            "base_failed": expr(_any_rule_sql(BASE_RULES)),
            "host_rejected": expr("rejected IS TRUE"),
        }
    )
    return flagged_df.selectExpr(
        "doc_id",
        *MEASURES,
        "base_failed",
        "NOT (base_failed OR host_rejected) AS kept",
        "host",
        "host_failure_rate",
        "host_rejected",
    )
