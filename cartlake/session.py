"""SparkSession setup and session helpers shared by all jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 9

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # AQE detects skew by compressed size, and rows sharing a hot key compress unusually well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Use a shuffled hash join to avoid a sort when every build-side partition is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Each build compiles a few hundred classes; the default cache size of 100 would evict them
    # all before the next build could reuse them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site of every column expression costs more than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("cartlake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Use one file listing task per core instead of one per folder, unless already configured."""
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is not None:
        return nullcontext()
    return changed_settings(
        spark, {_LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
    )


@contextmanager
def background_jobs(
    spark: SparkSession, max_workers: int = MAX_CONCURRENT_JOBS
) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits `func(*args)` to a thread pool. Wait for all jobs on exit."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap each job separately: each needs its own copy of the caller's job group and tags.
        yield lambda func, *args: pool.submit(
            inheritable_thread_target(spark)(func), *args
        )


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so small jobs use cores left idle by large ones.

    Results are returned in the order of `items`. All jobs finish before the first failure is
    raised.
    """
    with background_jobs(spark) as submit:
        futures = [submit(func, item) for item in items]
    return [future.result() for future in futures]


def run_in_parallel_by_item(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Like `run_in_parallel`, but return the results keyed by item."""
    return dict(run_in_parallel(spark, lambda item: (item, func(item)), items))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame as a local relation, which needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
