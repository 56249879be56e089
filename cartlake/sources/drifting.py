"""Read Parquet files with schema drift as a single table, without rewriting them."""

from collections import defaultdict
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from cartlake.operators.stacking import union_all
from cartlake.session import limit_listing_parallelism
from cartlake.storage.files import Folder


def _group_paths_by_schema(
    spark: SparkSession, paths: list[str]
) -> Iterator[tuple[str, list[str]]]:
    """Group paths with compatible schemas, recursively bisecting on type conflicts."""
    try:
        schema = spark.read.parquet(
            *paths, mergeSchema=True, recursiveFileLookup=True
        ).schema
    except (Py4JJavaError, PySparkException) as error:
        if "UNABLE_TO_INFER_SCHEMA" in str(error):
            return
        if "CANNOT_MERGE" not in str(error):
            raise
    else:
        yield schema.toDDL(), paths
        return
    if len(paths) == 1:
        names = Folder(spark, paths[0]).names()
        paths = [
            f"{paths[0]}/{name}" for name in names if name[0] not in "._" or "=" in name
        ]
    for half in filter(None, (paths[: len(paths) // 2], paths[len(paths) // 2 :])):
        yield from _group_paths_by_schema(spark, half)


def read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read all Parquet files under `path`, null-filling missing columns and widening numeric types.

    Spark's `mergeSchema` fails when a column is an integer in one file and a double in another.
    Folders with compatible files are read by path; only those with conflicts are expanded.
    Each distinct schema gets one scan, and the results are unioned.
    """
    with limit_listing_parallelism(spark):
        paths_by_schema = defaultdict(list)
        for schema, paths in _group_paths_by_schema(spark, [path]):
            paths_by_schema[schema] += paths
        if not paths_by_schema:
            raise FileNotFoundError(f"There are no Parquet files below {path}")
        return union_all(
            spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
            for schema, paths in paths_by_schema.items()
        )
