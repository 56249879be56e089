"""Save and load checks and table contracts as JSON, so bounds can change without a release.

A folder contains one file per table:

    {"table": "silver_orders", "checks": [{"kind": "table_size", "low": 80000, "high": 120000}]}
"""

from collections.abc import Iterable
from dataclasses import dataclass, fields
from datetime import datetime
from itertools import groupby

from cartlake.models.warehouse import TABLE_NAMES
from cartlake.quality import checks
from cartlake.quality.checks import Check
from cartlake.storage.files import Folder

CHECK_TYPES = {
    "unique": checks.Unique,
    "not_null": checks.NotNull,
    "accepted_values": checks.AcceptedValues,
    "relationships": checks.References,
    "range": checks.InRange,
    "mean": checks.MeanBetween,
    "distinct_count": checks.DistinctCountAbove,
    "recent": checks.Recent,
    "freshness": checks.Fresh,
    "table_size": checks.RowCountBetween,
    "same_row_count": checks.SameRowCount,
    "rule": checks.Rule,
    "group_rule": checks.GroupRule,
}


@dataclass(frozen=True, kw_only=True)
class InvalidCheck(Check):
    """Placeholder for an invalid check definition. It fails without blocking the other checks."""

    reason: str

    name = "unreadable"

    def findings(self) -> dict[str, str]:
        raise checks.CheckDefinitionError(f"{self.table}: {self.reason}")


def _serialize_check(check: Check) -> dict:
    kind = next(
        name for name, check_class in CHECK_TYPES.items() if type(check) is check_class
    )
    params = {
        field.name: getattr(check, field.name)
        for field in fields(check)
        if field.name not in ("table", "as_of")
        and getattr(check, field.name) != field.default
    }
    return {"kind": kind, **params}


def save_checks(folder: Folder, checks_to_save: Iterable[Check]) -> None:
    """Write one JSON file of checks per table to `folder`. Existing files are never overwritten."""
    sorted_checks = sorted(checks_to_save, key=lambda check: check.table)
    for table, table_checks in groupby(sorted_checks, lambda check: check.table):
        config = {"table": table, "checks": list(map(_serialize_check, table_checks))}
        folder.create_json(f"{table}.json", config, indent=2)


def _parse_check(table: str, definition: dict, as_of: datetime | None) -> Check:
    params = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in dict(definition).items()
    }
    check_class = CHECK_TYPES[params.pop("kind")]
    if check_class in (checks.Recent, checks.Fresh):
        params["as_of"] = as_of
    check = check_class(table, **params)
    if unknown_tables := check.reads.difference(TABLE_NAMES):
        raise ValueError(f"The warehouse has no table {min(unknown_tables)}")
    return check


def load_checks(folder: Folder, as_of: datetime | None = None) -> list[Check]:
    """Load checks from `folder`, with freshness evaluated at `as_of` (UTC) or at run time.

    A file that cannot be parsed, or a folder with no checks, produces an `InvalidCheck`.
    """
    loaded_checks: list[Check] = []
    for filename in (name for name in folder.names() if name.endswith(".json")):
        try:
            config = folder.read_json(filename)
            loaded_checks += [
                _parse_check(config["table"], entry, as_of)
                for entry in config["checks"]
            ]
        except (ValueError, TypeError, KeyError) as error:
            loaded_checks.append(InvalidCheck(filename, reason=repr(error)))
    return loaded_checks or [InvalidCheck(folder.path, reason="no check is declared")]
