"""Compare two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def diff_by_key(
    actual: DataFrame, expected: DataFrame, key: str, grain: Sequence[str] = ()
) -> DataFrame:
    """Return each `row_key` that is `missing`, `extra` or `different` in `actual`.

    Comparisons are exact and null-safe, including on the key. If the key is derived from a
    `grain` of non-null columns, those are used as the join keys, so a side that was just grouped
    by them is not shuffled again.
    """
    row_struct = f"struct({', '.join(expected.columns)})"

    def prepare_side(df: DataFrame, alias: str) -> DataFrame:
        join_keys = (f"{column} AS {alias}_{i}" for i, column in enumerate(grain))
        return df.selectExpr(
            f"{key} AS {alias}_key", f"{row_struct} AS {alias}", *join_keys
        )

    grain_condition = " AND ".join(f"have_{i} = want_{i}" for i in range(len(grain)))
    actual_side = prepare_side(actual, "have")
    expected_side = prepare_side(expected, "want")
    joined = actual_side.join(
        expected_side, expr(grain_condition or "have_key <=> want_key"), "full"
    )
    return joined.filter("have IS DISTINCT FROM want").selectExpr(
        "coalesce(have_key, want_key) AS row_key",
        "if(have IS NULL, 'missing', if(want IS NULL, 'extra', 'different')) AS drift",
    )
