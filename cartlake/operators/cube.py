"""A cube over three dimensions with exact distinct counts, without expanding the input rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lag

Dimensions = tuple[str, str, str]


def _first_occurrence_flags(column: str, dimensions: Dimensions) -> list[Column]:
    """Return one flag per grouping id, marking each value's first occurrence in its group.

    Every subset of three dimensions is a prefix of one of their three rotations, so three sorts
    suffice.
    """
    flags = {}
    for start in range(3):
        rotation = dimensions[start:] + dimensions[:start]
        window = Window.partitionBy(column).orderBy(*rotation)
        grouping_id, is_first = 0b111, lag(column).over(window).isNull()
        flags.setdefault(grouping_id, is_first)
        for name in rotation:
            grouping_id -= 0b100 >> dimensions.index(name)
            is_first = is_first | ~col(name).eqNullSafe(lag(name).over(window))
            flags.setdefault(grouping_id, is_first)
    return [
        col(column).isNotNull() & flags[grouping_id] for grouping_id in sorted(flags)
    ]


def aggregate_cube(
    df: DataFrame,
    dimensions: Dimensions,
    distinct: Mapping[str, str],
    sums: Mapping[str, str],
) -> DataFrame:
    """Compute a cube of `distinct` counts and `sums`, each mapping output names to input columns.

    Spark's native plan copies every row once per grouping set and distinct count before the
    shuffle: 24 times for two counts. Here each value is flagged in exactly one cell of every group
    it occurs in, which turns the distinct count into a sum, and only the aggregated cells are
    cubed. Rows are pre-aggregated to one per value and cell, so even a hot value's window
    partition is no larger than the cube. List the finest-grained column of `distinct` first.
    """
    pending_cols, sum_cols = list(distinct.values()), list(sums.values())

    def pre_aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*dimensions, *pending_cols).agg(
            *(F.sum(c).alias(c) for c in sum_cols)
        )

    cells, counts = pre_aggregate(df), []
    for name, column in distinct.items():
        flags = _first_occurrence_flags(column, dimensions)
        flag_cols = {
            f"{name}_{grouping_id}": flag.cast("int")
            for grouping_id, flag in enumerate(flags)
        }
        pending_cols.remove(column)
        sum_cols += flag_cols
        cells = pre_aggregate(cells.withColumns(flag_cols))
        counts.append(
            get(array(*map(F.sum, flag_cols)), F.grouping_id().cast("int")).alias(name)
        )
    totals = (F.sum(column).alias(name) for name, column in sums.items())
    return cells.cube(*dimensions).agg(*counts, *totals)
