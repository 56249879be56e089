"""Working folders under `spark.checkpoint.dir`, which outlive the loss of any executor."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cartlake.storage.files import Folder, OwnFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="cartlake-")


def _get_shared_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return _get_local_scratch_root()


def create_scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    """Return a new, empty folder accessible to all executors."""
    return Folder(spark, _get_shared_scratch_root(spark)).new_child(label)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[OwnFolder]:
    """Yield a folder from `create_scratch_folder` and delete it on exit."""
    folder = create_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        folder.remove()


def materialize(df: DataFrame, scratch_folder: Folder | None = None) -> DataFrame:
    """Compute `df` once and truncate its lineage by writing it to a scratch folder.

    The Parquet copy lets later steps prune columns, and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = (
        scratch_folder.new_child("rows")
        if scratch_folder
        else create_scratch_folder(spark, "rows")
    ).path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
