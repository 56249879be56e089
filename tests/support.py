"""Helpers shared by the tests."""

import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cartlake.lakehouse import Lakehouse
from cartlake.session import start_session


class InjectedFailure(RuntimeError):
    """Raised by a test to simulate a failure."""


def get_data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def start_test_session(temp_dir: Path) -> SparkSession:
    """Start a local session that retries failed tasks, as a cluster would."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
    }
    spark = start_session("local[*,2]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def reopen_lakehouse(lake: Lakehouse) -> Lakehouse:
    """Return a new lakehouse instance that sees only persisted state."""
    return Lakehouse(lake.spark, lake.root.path)


def connect_duckdb(data_dir: str):
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect(config={"threads": 2})
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')")
    return connection


def values(df: DataFrame, *columns: str) -> list:
    """Collect a sorted list, nulls first: scalars for one selected column, otherwise tuples."""
    rows = [tuple(row) for row in df.selectExpr(*(columns or ["*"])).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Run the query and return the total shuffle bytes written."""

    def sum_shuffle_bytes(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("shuffleBytesWritten").value()
            if name == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def track_shuffle_bytes(monkeypatch, path_part: str) -> list[int]:
    """Record the shuffle bytes of each subsequent Parquet write whose path contains `path_part`."""
    shuffle_bytes = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer: DataFrameWriter, path: str, *args, **options) -> None:
        if path_part in path:
            shuffle_bytes.append(measure_shuffle_bytes(writer._df))
        original_write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    return shuffle_bytes


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Compare rows as multisets, with a float tolerance because summation order affects rounding."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
