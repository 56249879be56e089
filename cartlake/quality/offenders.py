"""Find the rows and values that failed a check, for debugging and remediation."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from cartlake.models.warehouse import PRIMARY_KEYS, TableReader, read_referenced_columns
from cartlake.operators.joins import matching, anti_join
from cartlake.operators.stacking import union_with_label, union_all
from cartlake.quality.checks import (
    AcceptedValues,
    Check,
    GroupRule,
    KeyCheck,
    References,
    RowCheck,
    Rule,
)
from cartlake.session import create_local_dataframe

_FAILING_ROWS_SCHEMA = (
    "table_name STRING, column_name STRING, check_name STRING, row_key STRING"
)


def count_invalid_values(tables: TableReader, check: AcceptedValues) -> DataFrame:
    """Count the rows for each value that is not in the check's accepted values."""
    invalid_df = tables.read(check.table, check.column).filter(check.offends)
    return invalid_df.groupBy(
        lit(check.table).alias("table_name"),
        lit(check.column).alias("column_name"),
        col(check.column).alias("bad_value"),
    ).agg(count("*").alias("row_count"))


def find_rule_violations(
    tables: TableReader, rules: Iterable[Rule | GroupRule], key: str
) -> DataFrame:
    """Return the `rule_name` and `key` for each row or group that violates a rule."""

    def get_violations(rule: Rule | GroupRule) -> DataFrame:
        if isinstance(rule, GroupRule):
            return rule.failing_groups(tables)
        return read_referenced_columns(tables, rule.table, [key, rule.offends]).filter(
            rule.offends
        )

    return union_with_label(
        "rule_name", {rule.name: get_violations(rule).select(key) for rule in rules}
    )


def failing_rows(tables: TableReader, checks: Iterable[Check]) -> DataFrame:
    """Return one row per check and failing warehouse row, with its primary key as `row_key`.

    Aggregate checks, such as a mean or row count, have no row-level failures and are skipped.
    """
    failure_dfs = [create_local_dataframe(tables.spark, [], _FAILING_ROWS_SCHEMA)]
    checks_by_table = defaultdict(list)
    for check in checks:
        if isinstance(check, RowCheck):
            checks_by_table[check.table].append(check)
        elif isinstance(check, KeyCheck):
            failing_df = _find_key_check_failures(tables, check)
            failure_dfs.append(
                failing_df.selectExpr(*check.identity, _row_key_expr(check.table))
            )
    failure_dfs += [
        _find_row_check_failures(tables, table, row_checks)
        for table, row_checks in checks_by_table.items()
    ]
    return union_all(failure_dfs)


def _row_key_expr(table: str) -> str:
    return f"string({PRIMARY_KEYS[table]}) AS row_key"


def _find_row_check_failures(
    tables: TableReader, table: str, checks: Sequence[RowCheck]
) -> DataFrame:
    """Find the failures for all of a table's row checks in a single scan."""
    failure_exprs = (
        f"if({check.offends}, struct({', '.join(check.identity)}), NULL)"
        for check in checks
    )
    failing_df = tables.read(table).filter(
        " OR ".join(f"({check.offends})" for check in checks)
    )
    return failing_df.selectExpr(
        f"inline(array_compact(array({', '.join(failure_exprs)})))",
        _row_key_expr(table),
    )


def _find_key_check_failures(tables: TableReader, check: KeyCheck) -> DataFrame:
    df = tables.read(check.table).filter(f"{check.column} IS NOT NULL")
    if isinstance(check, References):
        return anti_join(df, tables.read(*check.key).toDF(check.column), check.column)
    return matching(
        df, df.groupBy(check.column).count().filter("count > 1"), check.column
    )
