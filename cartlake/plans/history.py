"""Reproduce historical builds. Bronze is append-only, so it still holds each build's input."""

from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from cartlake.lakehouse import Lakehouse
from cartlake.models.warehouse import TABLE_NAMES, Warehouse
from cartlake.plans.build import BuildResult, build
from cartlake.plans.refresh import ARRIVAL_POLICY, RefreshPolicy
from cartlake.sources.bronze import Bronze

BACKFILL_CUTOFF = datetime(2018, 7, 2)

# One build right after the backfill, one at the end of August, and one with no cutoff.
BUILD_CUTOFFS = (BACKFILL_CUTOFF, datetime(2018, 9, 1), None)


def run_builds_as_of(
    lake: Lakehouse,
    bronze: Bronze,
    cutoffs: Iterable[datetime | None] = BUILD_CUTOFFS,
    tables: Sequence[str] = TABLE_NAMES,
    policy: RefreshPolicy = ARRIVAL_POLICY,
) -> Iterator[BuildResult]:
    """Run one incremental build per cutoff, using the rows ingested before it."""
    for cutoff in cutoffs:
        yield build(lake, bronze.as_of(cutoff), tables=tables, policy=policy)


def build_incremental_warehouse(
    spark: SparkSession,
    data_dir: str,
    *tables: str,
    policy: RefreshPolicy = ARRIVAL_POLICY
) -> Warehouse:
    """Build `tables` incrementally at each of `BUILD_CUTOFFS` in a scratch warehouse."""
    lake = Lakehouse.scratch(spark)
    bronze = Bronze.in_folder(spark, data_dir)
    for _ in run_builds_as_of(lake, bronze, tables=tables, policy=policy):
        lake.warehouse.tidy()
    return lake.warehouse


def build_full_warehouse(spark: SparkSession, data_dir: str, *tables: str) -> Warehouse:
    """Run one full build of `tables` (all by default) in a scratch warehouse."""
    lake = Lakehouse.scratch(spark)
    build(
        lake, Bronze.in_folder(spark, data_dir), full=True, tables=tables or TABLE_NAMES
    )
    return lake.warehouse
