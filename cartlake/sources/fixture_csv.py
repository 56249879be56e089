"""Read and write bronze rows as CSV fixtures that round-trip losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from cartlake.schemas import SOURCES

_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def _get_fixture_path(root: str, source: str) -> str:
    return f"{root}/{source}.csv"


def write_fixture(df: DataFrame, root: str, source: str) -> None:
    """Write a source's bronze rows, encoding nulls as empty fields and empty strings as `""`."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.options(**_CSV_OPTIONS, **whitespace_options).csv(
        _get_fixture_path(root, source)
    )


def read_fixture(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Read a fixture using the source's bronze schema."""
    # Spark reads an unquoted empty field as `nullValue`, then converts all matching fields to
    # null. A sentinel that appears in no file preserves `""` and tokens such as `NA` as strings.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.schema(SOURCES[source].bronze_schema).csv(
        _get_fixture_path(root, source)
    )
