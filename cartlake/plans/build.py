"""Build silver and gold from bronze, fully or incrementally, with an optional quality gate."""

from collections.abc import Collection, Iterable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field

from cartlake.lakehouse import Lakehouse
from cartlake.models.silver import SILVER_MODELS
from cartlake.models.warehouse import (
    DAILY_SALES,
    FACT,
    MODELS,
    TABLE_NAMES,
    CachingTableReader,
    get_layer,
    get_upstream_tables,
    with_upstream,
)
from cartlake.plans.ingest import IngestState
from cartlake.plans.refresh import (
    ARRIVAL_POLICY,
    RefreshPolicy,
    refresh_model,
    refresh_silver,
)
from cartlake.quality.checks import Check
from cartlake.quality.runner import Report, group_by_scan, run_checks
from cartlake.session import background_jobs
from cartlake.sources.bronze import Bronze
from cartlake.storage.run_log import Run

# Tables in each stage depend only on tables in earlier stages.
STAGES = (
    tuple(SILVER_MODELS),
    tuple(name for name in MODELS if name != DAILY_SALES),
    (DAILY_SALES,),
)


@dataclass
class BuildResult:
    """Build outcome. `upserted` counts keys written to each keyed silver table and to `FACT`."""

    run: Run
    upserted: dict[str, int | None] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)
    report: Report = Report()

    def status(self, table: str) -> str:
        if table in self.skipped:
            return "skipped"
        return "failed" if self.report.of_table(table).failed else "passed"


def _get_stage_check_groups(
    stage: Sequence[str], checks: Iterable[Check]
) -> list[list[Check]]:
    """Return the checks whose last dependency is built in `stage`, grouped by shared scan."""
    stage_checks = (
        check for check in checks if max(check.reads, key=TABLE_NAMES.index) in stage
    )
    return group_by_scan(stage_checks)


def build(
    lake: Lakehouse,
    bronze: Bronze | None = None,
    *,
    full: bool = False,
    tables: Collection[str] = TABLE_NAMES,
    alone: bool = False,
    policy: RefreshPolicy = ARRIVAL_POLICY,
    checks: Sequence[Check] = (),
    gate: bool = False,
) -> BuildResult:
    """Refresh `tables` and their upstream tables, run their checks and log the run.

    With `alone`, only `tables` are written, and all others are read as currently stored. `bronze`
    defaults to `lake.bronze`. A missing table is always built in full. Each table starts as soon
    as its inputs are ready. With `gate`, it also waits for upstream checks and is skipped if any
    fail. Otherwise checks run concurrently and failures are only reported.
    """
    warehouse, bronze = lake.warehouse, bronze or lake.bronze
    selected = {name for name in with_upstream(tables) if name in tables or not alone}
    readable = selected | {
        name for name in TABLE_NAMES if alone and warehouse[name].exists()
    }
    checks = [
        check for check in checks if check.table in selected and check.reads <= readable
    ]
    reader = CachingTableReader(warehouse)
    write_jobs: dict[str, Future] = {}
    check_jobs: dict[Check, Future] = {}

    def wait_for_tables(names: set[str]) -> bool:
        return all(write_jobs[name].result() is not None for name in names & selected)

    def refresh_table(name: str) -> int | None:
        gate_checks = [
            check
            for check in checks
            if gate and check.reads <= get_upstream_tables(name)
        ]
        if not wait_for_tables(get_upstream_tables(name)) or any(
            c in check_jobs[c].result().failed for c in gate_checks
        ):
            return None
        with run.table(name, get_layer(name)) as table_run:
            if name in SILVER_MODELS:
                table_run.rows_written = refresh_silver(
                    warehouse, name, bronze, policy, full
                )
            else:
                table_run.rows_written = refresh_model(warehouse, name, policy, full)
        return table_run.rows_written

    def run_check_group(check_group: list[Check]) -> Report:
        return run_checks(
            reader, [check for check in check_group if wait_for_tables(check.reads)]
        )

    run_type = "full" if full else "incremental"
    cursor = IngestState.load(lake).last_batch_date
    with lake.run_log.run("build", run_type, batch_date=cursor) as run:
        with background_jobs(lake.spark, len(TABLE_NAMES) + len(checks)) as submit:
            for stage in STAGES:
                write_jobs.update(
                    {
                        name: submit(refresh_table, name)
                        for name in stage
                        if name in selected
                    }
                )
                for check_group in _get_stage_check_groups(stage, checks):
                    check_jobs.update(
                        dict.fromkeys(check_group, submit(run_check_group, check_group))
                    )

        result = BuildResult(run)
        result.report = sum(
            (job.result() for job in dict.fromkeys(check_jobs.values())), Report()
        )
        for name, job in write_jobs.items():
            if job.result() is None:
                result.skipped.append(name)
            else:
                result.upserted[name] = (
                    job.result() if name in SILVER_MODELS or name == FACT else None
                )
        if result.report.outcomes:
            result.report.announce()
        run.succeeded = not result.report.failed
        run.rows_written = sum(filter(None, result.upserted.values()))
        run.details = {
            "skipped": result.skipped,
            "failed_checks": [check.label for check in result.report.failed],
        }
    return result
