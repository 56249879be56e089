"""Staging: cast and rename bronze columns, without filtering or cleaning rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from cartlake.functions.casts import as_number, as_stamp, as_time, as_whole
from cartlake.schemas import INGESTED_AT, SOURCES, ColumnType
from cartlake.sources.bronze import Bronze

_CONVERTERS = {
    ColumnType.NUMBER: as_number,
    ColumnType.WHOLE: as_whole,
    ColumnType.TIME: as_time,
}


def _normalize_column_name(column: str) -> str:
    return column.replace("lenght", "length")


def _cast_exprs(source: str) -> dict[str, str]:
    column_types = SOURCES[source].columns.items()
    casts = {
        name: _CONVERTERS[dtype](name)
        for name, dtype in column_types
        if dtype in _CONVERTERS
    }
    return {**casts, INGESTED_AT: as_stamp(INGESTED_AT)}


def stage_source(df: DataFrame, source: str) -> DataFrame:
    """Cast a source's bronze columns, in batch or streaming. Unparseable values become null."""
    casts = _cast_exprs(source)
    return df.selectExpr(
        *(
            f"{casts[c]} AS {_normalize_column_name(c)}" if c in casts else f"`{c}`"
            for c in df.columns
        )
    )


def register_staging_views(bronze: Bronze, sources: Iterable[str] = SOURCES) -> None:
    """Register each source as the temporary view `stg_<source>`."""
    for source in sources:
        stage_source(bronze.read(source), source).createOrReplaceTempView(
            f"stg_{source}"
        )


def count_cast_failures(df: DataFrame, source: str) -> DataFrame:
    """Count the rows, nulls and unparseable values for each cast column of a source."""
    count_exprs = (
        f"""struct('{_normalize_column_name(name)}' AS column_name,
                   count(1) AS row_count,
                   count(1) - count({name}) AS missing_count,
                   count({name}) - count({cast_expr}) AS unreadable_count)"""
        for name, cast_expr in _cast_exprs(source).items()
    )
    return df.selectExpr(f"inline(array({', '.join(count_exprs)}))")
