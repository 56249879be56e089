"""Standalone sampling and fixture queries over a directory of bronze tables."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.fixtures import gate, slicing
from cartlake.operators.stacking import union_with_label
from cartlake.quality.suite import CHECKED_AT
from cartlake.schemas import SOURCES
from cartlake.session import create_local_dataframe
from cartlake.sources.bronze import Bronze
from cartlake.sources.fixture_csv import read_fixture, write_fixture
from cartlake.storage.scratch import create_scratch_folder


def _sample_bronze(spark: SparkSession, data_dir: str, *sources: str) -> Bronze:
    bronze = Bronze.in_folder(spark, data_dir)
    return slicing.extract_slice(
        bronze, slicing.sample_orders(bronze), sources or SOURCES
    )


def sample_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of orders that have a matching customer."""
    return slicing.sample_orders(Bronze.in_folder(spark, data_dir))


def sample_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one raw geolocation row per zip code used by the sampled customers or sellers."""
    geolocation_df = _sample_bronze(spark, data_dir, "geolocation").read("geolocation")
    return geolocation_df.drop("_source_file", "_batch_id")


def sample_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the sample's coverage of statuses, states, review scores and ingestion timestamps."""
    return slicing.slice_profile(
        _sample_bronze(spark, data_dir, "customers", "order_reviews")
    )


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows per foreign key, in both the full bronze data and the sample."""
    scopes = {
        "bronze": Bronze.in_folder(spark, data_dir),
        "slice": _sample_bronze(spark, data_dir),
    }
    return union_with_label(
        "scope",
        {name: slicing.orphan_counts(bronze) for name, bronze in scopes.items()},
    )


def fixture_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sample, and return each source's row count and whether the files were written."""
    sample = _sample_bronze(spark, data_dir)
    export_result = gate.export_fixtures(
        sample, create_scratch_folder(spark, "fixtures")
    )
    return slicing.row_counts(sample).selectExpr(
        "*", f"{export_result.written} AS written"
    )


def fixture_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the merge gate on fixtures generated from the sample, and return the results per table."""
    fixture_folder = create_scratch_folder(spark, "fixtures")
    gate.write_fixtures(_sample_bronze(spark, data_dir), fixture_folder)
    gate_result = gate.run_merge_gate(spark, fixture_folder.path)
    rows = []
    for name, table in gate_result.warehouse.tables.items():
        table_report = gate_result.report.of_table(name)
        schema_drift = gate_result.schemas.get(name)
        excluded_count = sum(check.table == name for check in gate_result.excluded)
        check_counts = (
            len(table_report.outcomes),
            excluded_count,
            len(table_report.failed),
        )
        rows.append(
            (name, table.count(), *check_counts, schema_drift and schema_drift.passed)
        )
    schema = """
        table_name STRING, row_count BIGINT, checks_run BIGINT, checks_excluded BIGINT,
        checks_failed BIGINT, schema_passed BOOLEAN
    """
    return create_local_dataframe(spark, rows, schema)


def fixture_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all bronze reviews to a CSV fixture with new ingestion metadata, then read them back."""
    source = "order_reviews"
    folder = create_scratch_folder(spark, "fixtures")
    reviews = Bronze.in_folder(spark, data_dir).read(source)
    write_fixture(gate.restamp(reviews, CHECKED_AT), folder.path, source)
    return read_fixture(spark, folder.path, source)
