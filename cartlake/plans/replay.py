"""Replay the landing backlog one day at a time, as the scheduled daily job would."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from cartlake.lakehouse import Lakehouse
from cartlake.models.warehouse import DAILY_SALES, Warehouse
from cartlake.plans.build import build
from cartlake.plans.ingest import IngestMode, ingest
from cartlake.plans.refresh import ARRIVAL_POLICY, RefreshPolicy
from cartlake.quality.checks import Check
from cartlake.sources.landing import Landing


@dataclass(frozen=True)
class ReplayDayResult:
    """Metrics for one day's ingest and build, with the resulting gold table totals."""

    day_index: int
    batch_id: str
    ingest_rows_written: int
    ingest_seconds: float
    build_seconds: float
    checks_failed: int
    fact_rows: int
    customer_count: int
    revenue: float


def _get_sales_totals(warehouse: Warehouse) -> tuple[int, float]:
    if not warehouse[DAILY_SALES].exists():
        return 0, 0.0
    totals = (
        warehouse.read(DAILY_SALES)
        .selectExpr("sum(order_item_count)", "sum(revenue)")
        .first()
    )
    return totals[0] or 0, totals[1] or 0.0


def replay(
    lake: Lakehouse,
    landing: Landing,
    days: int,
    policy: RefreshPolicy = ARRIVAL_POLICY,
    checks: Sequence[Check] = (),
    gate: bool = False,
) -> list[ReplayDayResult]:
    """Ingest the next folder and build incrementally, `days` times or until the backlog is empty.

    Each day's result is appended to the lakehouse's replay log. With `gate`, the replay stops
    after the first day with a failed check; otherwise failures are only reported.
    """
    warehouse, results = lake.warehouse, []
    for day_index in range(1, days + 1):
        ingest_result = ingest(lake, landing, IngestMode.ONCE)
        if not ingest_result.days:
            break
        build_result = build(lake, policy=policy, checks=checks, gate=gate)
        item_count, revenue = _get_sales_totals(warehouse)
        day_result = ReplayDayResult(
            day_index=day_index,
            batch_id=ingest_result.days[0],
            ingest_rows_written=ingest_result.run.rows_written,
            ingest_seconds=ingest_result.run.duration_seconds,
            build_seconds=build_result.run.duration_seconds,
            checks_failed=len(build_result.report.failed),
            fact_rows=item_count,
            customer_count=warehouse["dim_customer"].count(),
            revenue=revenue,
        )
        lake.replay_log.add(asdict(day_result))
        results.append(day_result)
        warehouse.tidy()
        if gate and day_result.checks_failed:
            break
    return results
