"""CI merge gate: export a sample as CSV fixtures, then build and validate the models from them."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartlake.fixtures.slicing import orphan_counts
from cartlake.lakehouse import Lakehouse
from cartlake.models.warehouse import Warehouse
from cartlake.plans.build import build
from cartlake.quality.checks import Check
from cartlake.quality.contracts import SchemaDrift, verify_gold_schemas
from cartlake.quality.runner import Report, exclude_tags
from cartlake.quality.suite import FRESHNESS_TAG, VOLUME_TAG, build_checks
from cartlake.schemas import INGESTED_AT, SOURCES
from cartlake.session import run_in_parallel
from cartlake.sources.bronze import Bronze, format_ingestion_timestamp
from cartlake.sources.fixture_csv import write_fixture
from cartlake.storage.editions import new_edition
from cartlake.storage.files import Folder

log = logging.getLogger(__name__)

# Placeholder that `restamp` writes to `_source_file` and `_batch_id`.
FIXTURE_ORIGIN = "ci_seed"


def restamp(df: DataFrame, ingested_at: datetime) -> DataFrame:
    """Overwrite the ingestion metadata so all bronze rows belong to a single fixture load."""
    origin = lit(FIXTURE_ORIGIN)
    metadata = {
        INGESTED_AT: lit(format_ingestion_timestamp(ingested_at)),
        "_source_file": origin,
        "_batch_id": origin,
    }
    return df.withColumns(metadata)


@dataclass(frozen=True)
class ExportResult:
    orphans: dict[str, int]
    written: bool


def write_fixtures(
    sample: Bronze, root: Folder, restamp_at: datetime | None = None
) -> None:
    """Write one CSV fixture per source, replacing the previous fixtures under `root` as a set."""
    with new_edition(root) as version_folder:

        def write_source(source: str) -> None:
            df = (
                restamp(sample.read(source), restamp_at)
                if restamp_at
                else sample.read(source)
            )
            write_fixture(df, version_folder.path, source)

        run_in_parallel(root.spark, write_source, SOURCES)


def export_fixtures(
    sample: Bronze,
    root: Folder,
    restamp_at: datetime | None = None,
    dry_run: bool = False,
) -> ExportResult:
    """Write a sample as fixtures unless it has orphan rows, which would fail every later build."""
    counts = orphan_counts(sample).filter("orphan_rows > 0").collect()
    orphans = {row.link_name: row.orphan_rows for row in counts}
    if orphans:
        log.warning(
            "No fixtures are written, because the slice has orphans: %s", orphans
        )
    if orphans or dry_run:
        return ExportResult(orphans, written=False)
    write_fixtures(sample, root, restamp_at)
    return ExportResult(orphans, written=True)


@dataclass(frozen=True)
class MergeGateResult:
    warehouse: Warehouse
    report: Report
    excluded: list[Check]
    schemas: dict[str, SchemaDrift]

    @property
    def passed(self) -> bool:
        return self.report.passed and all(
            drift.passed for drift in self.schemas.values()
        )


def run_merge_gate(spark: SparkSession, fixture_path: str) -> MergeGateResult:
    """Build a temporary warehouse from fixtures, run quality checks and validate the gold schemas.

    Freshness and volume checks need recent, full-size data. They are excluded rather than
    relaxed, because a relaxed threshold would miss the failures it is meant to catch.
    """
    lake = Lakehouse.scratch(spark)
    all_checks = build_checks()
    checks = exclude_tags(all_checks, {FRESHNESS_TAG, VOLUME_TAG})
    build_result = build(
        lake, Bronze.in_fixture(spark, fixture_path), full=True, checks=checks
    )
    excluded_checks = [check for check in all_checks if check not in checks]
    schema_results = verify_gold_schemas(lake.warehouse)
    gate_result = MergeGateResult(
        lake.warehouse, build_result.report, excluded_checks, schema_results
    )
    log.info("The merge gate is %s", "open" if gate_result.passed else "closed")
    return gate_result
