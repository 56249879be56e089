"""CLI command handlers. Each returns True on success, and its docstring is used as help text."""

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartlake.audits.loads import summarize_run_costs
from cartlake.audits.restatement import drift_report
from cartlake.fixtures import gate, slicing
from cartlake.lakehouse import Lakehouse
from cartlake.models.silver import SILVER_MODELS
from cartlake.models.staging import register_staging_views
from cartlake.models.warehouse import FACT, MODELS, Derived, TableReaderWithBronze
from cartlake.plans.build import build
from cartlake.plans.control import (
    CONTROL_SCHEMA,
    ControlledIngest,
    ControlTable,
    declared_sources,
)
from cartlake.plans.cycle import reset_lakehouse, run_cycle
from cartlake.plans.ingest import IngestRejectedError, ingest, reload_folders
from cartlake.plans.land import write_landing_from_dump
from cartlake.plans.refresh import POLICIES
from cartlake.plans.replay import replay
from cartlake.quality.checks import Check
from cartlake.quality.contracts import (
    table_contracts,
    verify_contracts,
    verify_gold_schemas,
)
from cartlake.quality.declarations import InvalidCheck, load_checks, save_checks
from cartlake.quality.drill import gate_drill_passed, run_gate_drill
from cartlake.quality.offenders import failing_rows
from cartlake.quality.profile import calibrate_bounds, propose_bounds
from cartlake.quality.runner import run_checks, exclude_tags
from cartlake.quality.suite import build_checks
from cartlake.reports.catalog import REPORTS
from cartlake.schemas import SOURCES
from cartlake.session import run_in_parallel
from cartlake.sources.bronze import Bronze, get_bronze_path, open_bronze
from cartlake.sources.dump import Dump
from cartlake.sources.landing import Landing
from cartlake.storage.files import Folder
from cartlake.storage.run_log import utc_now
from cartlake.streaming.ingest import landing_to_bronze
from cartlake.streaming.job import read_bronze_stream, run_streams
from cartlake.streaming.warehouse import bronze_to_warehouse


def _bronze(lake: Lakehouse, args: Namespace) -> Bronze:
    return (
        open_bronze(lake.spark, args.bronze_form, args.bronze)
        if args.bronze
        else lake.bronze
    )


def _load_declared_checks(
    spark: SparkSession, args: Namespace, get_default_checks: Callable
) -> list[Check]:
    folder = args.checks and Folder(spark, args.checks)
    checks = (
        load_checks(folder, args.as_of) if folder else get_default_checks(args.as_of)
    )
    return exclude_tags(checks, args.exclude_tag)


def _load_build_checks(spark: SparkSession, args: Namespace) -> list[Check]:
    """Load the build checks, raising on an unreadable check file so the quality gate fails closed."""
    checks = _load_declared_checks(spark, args, build_checks)
    for check in checks:
        if isinstance(check, InvalidCheck):
            raise IngestRejectedError(f"{check.table}: {check.reason}")
    return checks


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


def land(spark: SparkSession, args: Namespace) -> bool:
    """Partition a CSV dump into one landing folder per business day."""
    dump = Dump.from_files(spark, args.dump, dict(args.file))
    print(
        write_landing_from_dump(
            dump, Folder(spark, args.landing), args.cutoff, args.late_days
        ).metadata()
    )
    return True


def load(spark: SparkSession, args: Namespace) -> bool:
    """Append pending landing folders to bronze."""
    lake = Lakehouse(spark, args.lake)
    landing = Landing.open(spark, args.landing)
    options = {"full_refresh": args.full_refresh, "run_type": args.run_type}
    result = ingest(lake, landing, *args.modes, **options)
    print(f"Ingested {result.run.rows_written} rows from {len(result.folders)} folders")
    return True


def reload(spark: SparkSession, args: Namespace) -> bool:
    """Append a source's redelivered folders to bronze without moving the cursor."""
    lake = Lakehouse(spark, args.lake)
    landing = Landing.open(spark, args.landing)
    print(reload_folders(lake, landing, {args.source: args.folders}).rows)
    return True


def stream(spark: SparkSession, args: Namespace) -> bool:
    """Stream landing files into bronze, as an alternative to `ingest`."""
    lake = Lakehouse(spark, args.lake)
    landing = Landing.open(spark, args.landing)
    run_streams(
        [landing_to_bronze(lake, landing, source) for source in SOURCES], args.every
    )
    return True


def follow(spark: SparkSession, args: Namespace) -> bool:
    """Stream new bronze files into silver and gold, as an alternative to `build`."""
    streams = {
        model.source: read_bronze_stream(
            spark, get_bronze_path(args.folder, model.source), model.source
        )
        for model in SILVER_MODELS.values()
    }
    lake = Lakehouse(spark, args.lake, args.calendar)
    bronze = Bronze.in_folder(spark, args.folder)
    run_streams([bronze_to_warehouse(lake, streams, MODELS, bronze=bronze)], args.every)
    return True


def define_control(spark: SparkSession, args: Namespace) -> bool:
    """Write the control table for metadata-driven ingestion."""
    control_table = ControlTable(Lakehouse(spark, args.lake))
    reader = spark.read.schema(CONTROL_SCHEMA).options(header=True, mode="FAILFAST")
    sources = reader.csv(args.sources) if args.sources else declared_sources(spark)
    control_table.define(sources, args.patterns)
    control_table.frame().show(len(control_table.rows()), truncate=False)
    return True


def copy(spark: SparkSession, args: Namespace) -> bool:
    """Ingest using the control table. By default, copy the next folder for each source."""
    job = ControlledIngest(
        Lakehouse(spark, args.lake), Landing.open(spark, args.landing)
    )
    if args.history or args.day:
        print(job.backfill(args.cutoff) if args.history else job.load_day(args.day))
        return True
    manifest = spark.read.parquet(args.manifest) if args.manifest else job.landed_days()
    results = job.drain(manifest) if args.drain else job.run_cycle(manifest)
    print(*results, sep="\n")
    return not any(result.error for result in results)


def build_tables(spark: SparkSession, args: Namespace) -> bool:
    """Update silver and gold, gated by data quality checks."""
    lake = Lakehouse(spark, args.lake, args.calendar)
    result = build(
        lake,
        _bronze(lake, args),
        full=args.full,
        tables=args.select,
        alone=args.alone,
        policy=POLICIES[args.policy],
        checks=[] if args.no_checks else _load_build_checks(spark, args),
        gate=not args.no_gate,
    )
    for name in (*result.upserted, *result.skipped):
        print(f"{name:32} {result.status(name)}")
    return result.run.succeeded


def replay_queue(spark: SparkSession, args: Namespace) -> bool:
    """Ingest and build pending daily batches one at a time, stopping if a check fails."""
    lake = Lakehouse(spark, args.lake, args.calendar)
    landing = Landing.open(spark, args.landing)
    checks = [] if args.no_checks else _load_build_checks(spark, args)
    results = replay(
        lake, landing, args.days, POLICIES[args.policy], checks, gate=not args.no_gate
    )
    print(*results, sep="\n")
    return not any(result.checks_failed for result in results)


def cycle(spark: SparkSession, args: Namespace) -> bool:
    """Run the pipeline end to end, from a CSV dump to validated gold tables."""
    dump = Dump.from_files(spark, args.dump, dict(args.file))
    lake = Lakehouse(spark, args.lake, args.calendar)
    landing = Folder(spark, args.landing)
    return run_cycle(lake, dump, landing, args.cutoff).passed


def check(spark: SparkSession, args: Namespace) -> bool:
    """Run the build checks on the stored tables, and list the rows that fail."""
    warehouse = Lakehouse(spark, args.lake).warehouse
    selected_checks = [
        check for check in _load_build_checks(spark, args) if check.table in args.select
    ]
    report = run_checks(warehouse, selected_checks).announce()
    if failed_checks := [
        o.check for o in report.outcomes if not o.passed and not o.error
    ]:
        _write_or_show(failing_rows(warehouse, failed_checks), args)
    return report.passed


def verify(spark: SparkSession, args: Namespace) -> bool:
    """Verify volume, freshness and gold schemas. Schedule this separately from builds."""
    warehouse = Lakehouse(spark, args.lake).warehouse
    contracts = _load_declared_checks(spark, args, table_contracts)
    contract_results = (
        [] if args.schemas_only else [verify_contracts(warehouse, contracts)]
    )
    return all(
        result.passed
        for result in (*contract_results, *verify_gold_schemas(warehouse).values())
    )


def declare(spark: SparkSession, args: Namespace) -> bool:
    """Export editable check definitions for --checks: build/ for builds and contracts/ for `verify`."""
    warehouse = Lakehouse(spark, args.lake).warehouse
    for name, checks in {
        "build": build_checks(),
        "contracts": table_contracts(),
    }.items():
        if args.bounds == "measured":
            checks = calibrate_bounds(warehouse, checks)
        elif args.bounds == "proposed":
            bounded_checks = [check for check in checks if hasattr(check, "low")]
            proposed_checks = {
                p.current: p.proposed for p in propose_bounds(warehouse, bounded_checks)
            }
            checks = [proposed_checks.get(check, check) for check in checks]
        save_checks(Folder(spark, args.checks) / name, checks)
    return True


def drill(spark: SparkSession, args: Namespace) -> bool:
    """Test the quality gate: inject an invalid review, verify it is caught, and restore the original."""
    stages = run_gate_drill(Lakehouse(spark, args.lake))
    print(*stages, sep="\n")
    return gate_drill_passed(stages)


def fixtures(spark: SparkSession, args: Namespace) -> bool:
    """Extract and profile a referentially complete bronze sample, optionally writing it as CSV."""
    bronze = _bronze(Lakehouse(spark, args.lake), args)
    sample = slicing.extract_slice(
        bronze, slicing.sample_orders(bronze, args.orders, args.salt)
    )
    slicing.row_counts(sample).show(truncate=False)
    slicing.slice_profile(sample).show(truncate=False, vertical=True)
    restamp_at = utc_now() if args.restamp else None
    root = Folder(spark, args.fixtures)
    return not gate.export_fixtures(
        sample, root, restamp_at, dry_run=not args.write
    ).orphans


def merge_gate(spark: SparkSession, args: Namespace) -> bool:
    """Build and validate all models from CSV fixtures in a temporary warehouse."""
    return gate.run_merge_gate(spark, args.fixtures).passed


def report(spark: SparkSession, args: Namespace) -> bool:
    """Run a report on the stored warehouse."""
    lake = Lakehouse(spark, args.lake)
    _write_or_show(
        REPORTS[args.name].rows(
            TableReaderWithBronze(lake.warehouse, _bronze(lake, args))
        ),
        args,
    )
    return True


def sql(spark: SparkSession, args: Namespace) -> bool:
    """Run Spark SQL on the staging views and the silver and gold tables."""
    lake = Lakehouse(spark, args.lake)
    register_staging_views(_bronze(lake, args))
    lake.warehouse.register_views()
    _write_or_show(spark.sql(args.query), args)
    return True


def drift(spark: SparkSession, args: Namespace) -> bool:
    """List the keys of rows that differ between the upserted tables and a full rebuild."""
    lake = Lakehouse(spark, args.lake)
    rebuilt = Derived(spark, _bronze(lake, args))
    _write_or_show(drift_report(lake.warehouse, rebuilt, [*SILVER_MODELS, FACT]), args)
    return True


def runs(spark: SparkSession, args: Namespace) -> bool:
    """Compare the row counts and durations of full and incremental runs."""
    run_log = Lakehouse(spark, args.lake).run_log
    _write_or_show(
        run_log.by_table() if args.by_table else summarize_run_costs(run_log.read()),
        args,
    )
    return True


def compact(spark: SparkSession, args: Namespace) -> bool:
    """Compact each table into a single plain Parquet folder."""
    lake = Lakehouse(spark, args.lake)
    tables = [lake.warehouse[name] for name in args.select]
    if args.with_bronze:
        tables += lake.bronze.tables()
    run_in_parallel(spark, lambda table: table.compact(), tables)
    return True


def superseded(spark: SparkSession, args: Namespace) -> bool:
    """List folders no longer referenced by any table, for a retention job to delete."""
    for table in Lakehouse(spark, args.lake).tables():
        for name in table.superseded_folders():
            print((table.folder / name).uri)
    return True


def start_over(spark: SparkSession, args: Namespace) -> bool:
    """Clear bronze, the warehouse and the cursors, preserving the landing zone and logs."""
    reset_lakehouse(Lakehouse(spark, args.lake))
    return True
