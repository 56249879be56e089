"""Joins to keyed tables that let adaptive query execution (AQE) split a hot key.

No broadcast hints are used: Spark broadcasts a side only when its measured size allows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join `df`, which may be skewed on `key`, to `lookup_df`. Null keys never match.

    Spark splits a skewed partition only if both sides come directly from the join's own
    shuffle. A table that was just deduplicated on `key` would keep its partitioning instead,
    leaving the hot key in one task. Adding the key's hash to the join condition forces a new
    shuffle without changing the result.
    """
    renamed_df = lookup_df.withColumnRenamed(key, "_lookup_key")
    condition = expr(
        f"xxhash64(`{key}`) = xxhash64(_lookup_key) AND `{key}` = _lookup_key"
    )
    return df.join(renamed_df, condition, how).drop("_lookup_key")


def matching(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs in `other` (a left semi join)."""
    return skew_join(df, other.select(key).distinct(), key, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is null or does not occur in `other`."""
    return skew_join(df, other.select(key).distinct(), key, "left_anti")
