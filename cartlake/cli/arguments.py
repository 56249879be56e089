"""CLI subcommand and argument definitions."""

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import date, datetime

from cartlake.cli import commands
from cartlake.fixtures.slicing import SAMPLE_SALT, SAMPLE_SIZE
from cartlake.models.gold import CALENDAR
from cartlake.models.warehouse import TABLE_NAMES
from cartlake.plans.control import BACKFILL_PATTERNS
from cartlake.plans.ingest import IngestMode
from cartlake.plans.refresh import POLICIES
from cartlake.quality.suite import FRESHNESS_TAG, VOLUME_TAG
from cartlake.reports.catalog import REPORTS
from cartlake.schemas import DEFAULT_CUTOFF, SOURCES
from cartlake.sources.bronze import BRONZE_READERS


def _flag_option(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


def _mode_option(mode: IngestMode, help_text: str) -> dict:
    return dict(
        action="append_const", dest="modes", const=mode, default=[], help=help_text
    )


_ARGUMENTS = {
    "lake": dict(help="root of the lakehouse"),
    "landing": dict(help="root of the landing zone"),
    "dump": dict(help="folder with a <source>.csv for each source"),
    "folder": dict(
        help="folder with a subfolder bronze_<source>.parquet for each source"
    ),
    "fixtures": dict(help="folder of the CSV fixtures"),
    "checks": dict(help="a new folder for the files"),
    "source": dict(choices=SOURCES),
    "folders": dict(nargs="+", help="names of landing folders"),
    "name": dict(choices=REPORTS),
    "query": dict(help="a Spark SQL query"),
    "--file": dict(
        nargs=2,
        action="append",
        default=[],
        metavar=("SOURCE", "NAME"),
        help="another file name or pattern for a source",
    ),
    "--cutoff": dict(
        type=date.fromisoformat, default=DEFAULT_CUTOFF, help="last day of history"
    ),
    "--late-days": dict(
        type=int, help="send an order that is this many days old a second time"
    ),
    "--backfill": _mode_option(IngestMode.BACKFILL, "the folders through the cutoff"),
    "--once": _mode_option(IngestMode.ONCE, "the next folder"),
    "--all": _mode_option(IngestMode.ALL, "all remaining folders"),
    "--full-refresh": _flag_option("discard bronze and the cursor first"),
    "--run-type": dict(
        choices=("full", "incremental"), help="the label in the run log"
    ),
    "--every": dict(help="keep running at an interval, such as '5 minutes'"),
    "--sources": dict(
        help="CSV file of control rows; by default the nine declared sources"
    ),
    "--patterns": dict(
        nargs="+", default=BACKFILL_PATTERNS, help="folder names of the history"
    ),
    "--history": _flag_option("copy the folders that match the stored patterns"),
    "--day": dict(
        type=date.fromisoformat, help="copy this folder for all daily sources"
    ),
    "--drain": _flag_option("repeat until no source has a next folder"),
    "--manifest": dict(
        help="Parquet table of batch_date; by default the folders in landing"
    ),
    "--bronze": dict(
        help="path or namespace of bronze, if it is not the lakehouse's own"
    ),
    "--bronze-form": dict(choices=BRONZE_READERS, default="folder"),
    "--full": _flag_option("rebuild from all of bronze"),
    "--select": dict(
        nargs="+", choices=TABLE_NAMES, default=TABLE_NAMES, metavar="TABLE"
    ),
    "--alone": _flag_option(
        "write only the selected tables, and read all others as they are stored"
    ),
    "--calendar": dict(
        nargs=2,
        type=date.fromisoformat,
        default=CALENDAR,
        metavar=("FIRST", "LAST"),
        help="the bounds of dim_date",
    ),
    "--checks": dict(help="folder of declared checks, in place of the standard ones"),
    "--bounds": dict(choices=("standard", "measured", "proposed"), default="standard"),
    "--by-table": _flag_option("list the rows and seconds of each table in each run"),
    "--policy": dict(
        choices=POLICIES, default="arrival", help="how stored rows are treated"
    ),
    "--no-checks": _flag_option("only build"),
    "--no-gate": _flag_option("report failed checks, but skip no table"),
    "--exclude-tag": dict(nargs="+", choices=(FRESHNESS_TAG, VOLUME_TAG), default=[]),
    "--as-of": dict(
        type=datetime.fromisoformat, help="judge freshness at this time (UTC)"
    ),
    "--days": dict(type=int, default=30, help="the most days to replay"),
    "--schemas-only": _flag_option("leave out volume and freshness"),
    "--orders": dict(
        type=int, default=SAMPLE_SIZE, help="the number of orders to sample"
    ),
    "--salt": dict(default=SAMPLE_SALT, help="another salt draws another sample"),
    "--restamp": _flag_option("give all rows the present arrival time"),
    "--write": _flag_option("write the files; without it nothing is changed"),
    "--with-bronze": _flag_option("also merge the loads of each bronze table"),
    "--out": dict(help="write the whole result to this new Parquet folder"),
    "--rows": dict(
        type=int, default=20, help="the number of rows to print without --out"
    ),
}

_BRONZE_ARGS = "--bronze --bronze-form"
_CHECK_ARGS = "--checks --exclude-tag --as-of"
_BUILD_ARGS = f"--policy --calendar --no-checks|--no-gate {_CHECK_ARGS}"
_OUTPUT_ARGS = "--out --rows"

# Arguments separated by "|" are mutually exclusive.
_COMMANDS: dict[str, tuple[Callable, str]] = {
    "land": (commands.land, "dump landing --file --cutoff --late-days"),
    "ingest": (
        commands.load,
        "lake landing --backfill --once --all --full-refresh --run-type",
    ),
    "reload": (commands.reload, "lake landing source folders"),
    "stream": (commands.stream, "lake landing --every"),
    "control": (commands.define_control, "lake --sources --patterns"),
    "copy": (commands.copy, "lake landing --history|--day|--drain --cutoff --manifest"),
    "build": (
        commands.build_tables,
        f"lake --full --select --alone {_BUILD_ARGS} {_BRONZE_ARGS}",
    ),
    "follow": (commands.follow, "lake folder --every --calendar"),
    "replay": (commands.replay_queue, f"lake landing --days {_BUILD_ARGS}"),
    "cycle": (commands.cycle, "lake dump landing --file --cutoff --calendar"),
    "check": (commands.check, f"lake --select {_CHECK_ARGS} {_OUTPUT_ARGS}"),
    "verify": (commands.verify, f"lake --schemas-only {_CHECK_ARGS}"),
    "declare": (commands.declare, "lake checks --bounds"),
    "drill": (commands.drill, "lake"),
    "fixtures": (
        commands.fixtures,
        f"lake fixtures --orders --salt --restamp --write {_BRONZE_ARGS}",
    ),
    "merge-gate": (commands.merge_gate, "fixtures"),
    "report": (commands.report, f"lake name {_OUTPUT_ARGS} {_BRONZE_ARGS}"),
    "sql": (commands.sql, f"lake query {_OUTPUT_ARGS} {_BRONZE_ARGS}"),
    "drift": (commands.drift, f"lake {_OUTPUT_ARGS} {_BRONZE_ARGS}"),
    "runs": (commands.runs, f"lake --by-table {_OUTPUT_ARGS}"),
    "compact": (commands.compact, "lake --select --with-bronze"),
    "superseded": (commands.superseded, "lake"),
    "reset": (commands.start_over, "lake"),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="cartlake", description="An incremental lakehouse for order data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arg_specs) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_spec in arg_specs.split():
            group = (
                subparser.add_mutually_exclusive_group()
                if "|" in arg_spec
                else subparser
            )
            for argument in arg_spec.split("|"):
                group.add_argument(argument, **_ARGUMENTS[argument])
    return parser
