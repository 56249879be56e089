"""Fault injection drill that verifies the quality gate detects invalid data."""

from dataclasses import dataclass

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from cartlake.lakehouse import Lakehouse, next_ingest_timestamp
from cartlake.plans.build import build
from cartlake.quality.suite import SCORE_RANGE_CHECK
from cartlake.schemas import INGESTED_AT, SOURCES
from cartlake.session import create_local_dataframe
from cartlake.sources.bronze import conform_to_bronze_schema, format_ingestion_timestamp

SOURCE = "order_reviews"
INVALID_SCORE = 99
PROBE_MARKER = "quality_gate_probe"


@dataclass(frozen=True)
class DrillStage:
    stage: str
    review_id: str
    review_score: int
    failing_rows: int
    bronze_rows: int
    silver_rows: int


def _build_and_count_failures(lake: Lakehouse) -> int:
    (outcome,) = build(
        lake, tables=[SCORE_RANGE_CHECK.table], checks=[SCORE_RANGE_CHECK]
    ).report.outcomes
    return outcome.findings["below_rows"] + outcome.findings["above_rows"]


def run_gate_drill(lake: Lakehouse) -> list[DrillStage]:
    """Re-ingest the latest valid review with an invalid score, then with its original score.

    Both rows are appended to bronze and reach silver through the regular incremental build.
    Returns the stages `before`, `poisoned` and `restored`, or an empty list if no review is valid.
    """
    bronze = lake.bronze.table(SOURCE)
    silver = lake.warehouse[SCORE_RANGE_CHECK.table]
    baseline_failures = _build_and_count_failures(lake)
    valid_df = silver.read().filter(
        f"review_score BETWEEN {SCORE_RANGE_CHECK.low} AND {SCORE_RANGE_CHECK.high}"
    )
    probe = conform_to_bronze_schema(
        valid_df.orderBy(desc(INGESTED_AT), desc("review_id")).limit(1), SOURCE
    ).first()
    if probe is None:
        return []

    def append_probe(score: str, batch_id: str) -> None:
        row = probe.asDict() | {
            "review_score": score,
            INGESTED_AT: format_ingestion_timestamp(next_ingest_timestamp([bronze])),
            "_source_file": PROBE_MARKER,
            "_batch_id": batch_id,
        }
        bronze.append(
            create_local_dataframe(
                lake.spark, [list(row.values())], SOURCES[SOURCE].bronze_schema
            )
        )

    def capture_stage(stage: str, failing_rows: int) -> DrillStage:
        probe_score = when(col("review_id") == probe.review_id, col("review_score"))
        score, silver_rows = silver.read().agg(F.max(probe_score), count("*")).first()
        return DrillStage(
            stage, probe.review_id, score, failing_rows, bronze.count(), silver_rows
        )

    stages = [capture_stage("before", baseline_failures)]
    append_probe(str(INVALID_SCORE), PROBE_MARKER)
    try:
        stages.append(capture_stage("poisoned", _build_and_count_failures(lake)))
    finally:
        append_probe(probe.review_score, f"{PROBE_MARKER}_restore")
    return [*stages, capture_stage("restored", _build_and_count_failures(lake))]


def gate_drill_passed(stages: list[DrillStage]) -> bool:
    """Return whether failures rose by exactly one after injection, then returned to baseline."""
    failures = [stage.failing_rows for stage in stages]
    return bool(failures) and failures == [failures[0], failures[0] + 1, failures[0]]
