"""Deduplicate records, keeping the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartlake.operators.sieve import FILTER_WORDS, Sieve


def latest_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return each key's latest row by `precedence`, breaking ties on the other columns in order.

    Nulls rank lowest. Every column is compared, so the result is deterministic regardless of row
    order or task retries. Using an aggregate instead of a window means each task emits one row
    per key, so a key with billions of versions costs no more to shuffle than any other.

    `columns` selects the output columns. Tie-breakers after the last selected column cannot
    affect the result, so they are neither read nor shuffled.
    """
    input_cols = rows.columns
    output_cols = list(columns or input_cols)
    order_cols = [
        *precedence,
        *(name for name in input_cols if name not in (*keys, *precedence)),
    ]
    while order_cols and order_cols[-1] not in output_cols:
        order_cols.pop()
    if not order_cols:
        return rows.select(*keys).distinct().select(*output_cols)
    latest_df = rows.groupBy(*keys).agg(
        expr(f"max(struct({', '.join(order_cols)})) AS _winner")
    )
    return latest_df.selectExpr(
        *(name if name in keys else f"_winner.{name}" for name in output_cols)
    )


def latest_by_key_sparse_duplicates(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate like `latest_by_key`, but shuffle only rows whose key may be duplicated.

    A first pass builds a Bloom filter with one bit set per duplicate key hash. Only rows that
    match the filter are ranked, so a false positive costs a shuffled row but does not affect the
    result. At tens of millions of duplicate keys the filter saturates and most rows are ranked.
    `rows` is read three times and must be deterministic.
    """
    duplicate_filter = Sieve.of_repeats(rows, *keys, words=FILTER_WORDS)
    latest_df = latest_by_key(duplicate_filter.passing(rows), keys, precedence)
    return duplicate_filter.ruled_out(rows).unionByName(latest_df)


def filter_newer_records(
    incoming_df: DataFrame, existing_df: DataFrame, key: str, precedence: Sequence[str]
) -> DataFrame:
    """Return the incoming rows that have a new key or rank strictly above the existing row."""
    combined_df = incoming_df.selectExpr("*", "false AS _rival").unionByName(
        existing_df.selectExpr("*", "true AS _rival")
    )
    return (
        latest_by_key_sparse_duplicates(combined_df, [key], precedence)
        .filter("NOT _rival")
        .drop("_rival")
    )
