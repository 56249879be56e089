"""Run data quality checks, batching those that can share a single scan."""

import logging
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cartlake.models.warehouse import TableReader
from cartlake.operators.stacking import union_all
from cartlake.quality.checks import Check, CheckDefinitionError
from cartlake.session import run_in_parallel, create_local_dataframe
from cartlake.storage.tables import MissingTableError

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckResult:
    """The result of one check. `error` is set if the check could not run."""

    check: Check
    passed: bool
    findings: dict
    error: str | None = None


@dataclass(frozen=True)
class Report:
    outcomes: tuple[CheckResult, ...] = ()

    def __add__(self, other: "Report") -> "Report":
        return Report(self.outcomes + other.outcomes)

    @property
    def failed(self) -> list[Check]:
        return [result.check for result in self.outcomes if not result.passed]

    @property
    def passed(self) -> bool:
        """Whether all checks passed. An empty report counts as a failure."""
        return bool(self.outcomes) and not self.failed

    @property
    def verdict(self) -> str:
        if self.passed:
            return f"PASSED: all {len(self.outcomes)} checks"
        failed_labels = (
            ", ".join(check.label for check in self.failed) or "none was declared"
        )
        return f"FAILED: {len(self.failed)} of {len(self.outcomes)} checks: {failed_labels}"

    def of_table(self, table: str) -> "Report":
        return Report(tuple(r for r in self.outcomes if r.check.table == table))

    def announce(self) -> "Report":
        for error in sorted({result.error for result in self.outcomes if result.error}):
            log.error(error)
        log.log(logging.INFO if self.passed else logging.WARNING, self.verdict)
        return self

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per check."""
        return create_local_dataframe(
            spark,
            [
                (r.check.table, r.check.column, r.check.name, r.check.tag, r.passed)
                for r in self.outcomes
            ],
            "table_name STRING, column_name STRING, check_name STRING, tag STRING, passed BOOLEAN",
        )


def exclude_tags(checks: Iterable[Check], tags: Collection[str]) -> list[Check]:
    return [check for check in checks if check.tag not in tags]


def get_input_tables(checks: Iterable[Check]) -> set[str]:
    return {table for check in checks for table in check.reads}


def group_by_scan(checks: Iterable[Check]) -> list[list[Check]]:
    groups = defaultdict(list)
    for check in checks:
        groups[check.scan_id].append(check)
    return list(groups.values())


def _evaluate_check_group(tables: TableReader, group: Sequence[Check]) -> DataFrame:
    """Return a single-row DataFrame with one struct of metrics per check in the group."""
    structs = []
    for index, check in enumerate(group):
        metric_exprs = [f"{sql} AS {name}" for name, sql in check.findings().items()]
        structs.append(
            f"struct({', '.join(check.identity + metric_exprs)}) AS check_{index}"
        )
    return group[0].scan(tables, group).selectExpr(*structs)


def findings(tables: TableReader, checks: Iterable[Check]) -> DataFrame:
    """Return one row of metrics per check. All checks must report the same metrics."""
    group_dfs = (
        _evaluate_check_group(tables, group) for group in group_by_scan(checks)
    )
    return union_all(df.selectExpr("inline(array(*))") for df in group_dfs)


def run_checks(tables: TableReader, checks: Sequence[Check]) -> Report:
    """Run all checks without stopping on failure. A missing table or column fails the check."""

    def run_group(group: list[Check]) -> list[CheckResult]:
        try:
            metrics = _evaluate_check_group(tables, group).first()
        except (MissingTableError, CheckDefinitionError, AnalysisException) as error:
            if len(group) > 1:
                return [result for check in group for result in run_group([check])]
            return [CheckResult(group[0], False, {}, error=str(error).splitlines()[0])]
        return [
            CheckResult(c, row.passed, row.asDict())
            for c, row in zip(group, metrics, strict=True)
        ]

    group_results = run_in_parallel(tables.spark, run_group, group_by_scan(checks))
    results_by_check = {
        result.check: result for results in group_results for result in results
    }
    return Report(tuple(results_by_check[check] for check in checks))
