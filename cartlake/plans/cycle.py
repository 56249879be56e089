"""Run the end-to-end pipeline, or reset the lakehouse."""

from dataclasses import dataclass
from datetime import date, datetime

from cartlake.lakehouse import Lakehouse
from cartlake.plans.build import build
from cartlake.plans.control import ControlTable
from cartlake.plans.ingest import IngestMode, ingest
from cartlake.plans.land import write_landing_from_dump
from cartlake.quality.contracts import (
    SchemaDrift,
    table_contracts,
    verify_contracts,
    verify_gold_schemas,
)
from cartlake.quality.runner import Report
from cartlake.quality.suite import build_checks
from cartlake.schemas import DEFAULT_CUTOFF
from cartlake.sources.dump import Dump
from cartlake.storage.files import Folder


@dataclass(frozen=True)
class CycleResult:
    checks: Report
    contracts: Report
    schemas: dict[str, SchemaDrift]

    @property
    def passed(self) -> bool:
        return all(
            result.passed
            for result in (self.checks, self.contracts, *self.schemas.values())
        )


def run_cycle(
    lake: Lakehouse,
    dump: Dump,
    landing_root: Folder,
    cutoff: date = DEFAULT_CUTOFF,
    as_of: datetime | None = None,
) -> CycleResult:
    """Land the dump, backfill and build in full, catch up incrementally, and verify the result.

    Overwrites existing lakehouse data. Failed checks are reported but do not stop the pipeline.
    """
    with lake.run_log.run("land", "full", batch_date=cutoff):
        landing = write_landing_from_dump(dump, landing_root, cutoff)
    ingest(lake, landing, IngestMode.BACKFILL, full_refresh=True)
    build(lake, full=True)

    ingest(lake, landing, IngestMode.ALL)
    build_result = build(lake, checks=build_checks(as_of))

    with lake.run_log.run("verify", "full") as run:
        contract_report = verify_contracts(lake.warehouse, table_contracts(as_of))
        result = CycleResult(
            build_result.report, contract_report, verify_gold_schemas(lake.warehouse)
        )
        run.succeeded = result.passed
        run.details = {
            "failed_contracts": [check.label for check in contract_report.failed]
        }
    return result


def reset_lakehouse(lake: Lakehouse) -> None:
    """Clear cursors and tables to force a full ingest and build. Keep landing files and logs."""
    control = ControlTable(lake)
    control.move_cursors([row.table_name for row in control.rows()], None)
    lake.discard_bronze()
    for table in lake.warehouse.tables.values():
        table.clear()
