"""Append landing folders to bronze, using a single folder cursor for all sources.

The cursor is saved only after all appends succeed. An interrupted run is safe to retry:
each bronze table records the last folder it loaded, so no rows are lost or duplicated.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date, datetime
from enum import Enum

from cartlake.lakehouse import Lakehouse, next_ingest_timestamp
from cartlake.schemas import REFERENCE_FOLDER, SOURCES, UPDATED_AT
from cartlake.session import limit_listing_parallelism, run_in_parallel_by_item
from cartlake.sources.bronze import add_ingestion_metadata
from cartlake.sources.landing import Feed, Landing, LandingMetadata
from cartlake.storage.run_log import Run
from cartlake.storage.tables import Table


class IngestMode(Enum):
    """Which daily folders after the cursor to load. The reference folder loads once in any mode."""

    BACKFILL = "backfill"
    ONCE = "once"
    ALL = "all"


class IngestRejectedError(ValueError):
    """The request is ambiguous or would lose rows. Raised before any data is modified."""


@dataclass(frozen=True)
class IngestState:
    last_batch_date: date | None = None
    processed_folders: list[str] = field(default_factory=list)
    total_rows: dict[str, int] = field(default_factory=dict)
    last_updated_at: dict[str, str] = field(default_factory=dict)
    last_run_id: str | None = None

    @classmethod
    def load(cls, lake: Lakehouse) -> "IngestState":
        record = lake.ingest_state.latest() or {}
        cursor = record.get("last_batch_date")
        return cls(
            **{**record, "last_batch_date": cursor and date.fromisoformat(cursor)}
        )

    def save(self, lake: Lakehouse) -> None:
        lake.ingest_state.add(asdict(self))


@dataclass(frozen=True)
class Ingested:
    run: Run
    arrived_at: datetime
    folders: list[str]
    rows: dict[str, int]

    @property
    def days(self) -> list[str]:
        return [folder for folder in self.folders if folder != REFERENCE_FOLDER]


def resolve_mode(
    modes: Collection[IngestMode], metadata: LandingMetadata | None
) -> IngestMode:
    """Return the ingest mode, which must be explicit if a backlog could be loaded by accident."""
    match list(set(modes)):
        case [] if metadata is None:
            return IngestMode.ALL
        case []:
            raise IngestRejectedError(
                "Landing has a queue of later days; choose backfill, once or all."
            )
        case [IngestMode.BACKFILL] if metadata is None:
            raise IngestRejectedError(
                "A backfill needs the cutoff, but landing has no metadata."
            )
        case [mode]:
            return mode
    raise IngestRejectedError("The modes backfill, once and all exclude each other.")


def get_pending_folders(
    available: Collection[str],
    state: IngestState,
    mode: IngestMode,
    cutoff: date | None = None,
) -> list[str]:
    """Return the folders that a run should load, in order."""
    cursor = state.last_batch_date.isoformat() if state.last_batch_date else ""
    days = sorted(
        name for name in available if name != REFERENCE_FOLDER and name > cursor
    )
    if mode is IngestMode.BACKFILL:
        days = [day for day in days if day <= cutoff.isoformat()]
    elif mode is IngestMode.ONCE:
        days = days[:1]
    if (
        REFERENCE_FOLDER in available
        and REFERENCE_FOLDER not in state.processed_folders
    ):
        return [REFERENCE_FOLDER, *days]
    return days


def _append_unloaded_folders(
    feed: Feed, folders: Sequence[str], table: Table, ingested_at: datetime
) -> int:
    """Append the folders in a single write, skipping any that an interrupted run already loaded."""
    last_loaded = table.snapshot().marks.get("ingest", "")
    unloaded = [folder for folder in folders if folder > last_loaded]
    if not unloaded:
        return 0
    return table.append(
        add_ingestion_metadata(feed.read(unloaded), ingested_at),
        {"ingest": unloaded[-1]},
    )


def _list_landed_folders(landing: Landing) -> dict[str, set[str]]:
    folders_by_source = run_in_parallel_by_item(
        landing.root.spark, lambda s: set(landing.feed(s).folders()), SOURCES
    )
    if not any(folders_by_source.values()) and not landing.is_empty():
        raise IngestRejectedError(
            f"{landing.root.path} is not empty, but has no folder of any source."
        )
    return folders_by_source


def ingest(
    lake: Lakehouse,
    landing: Landing,
    *modes: IngestMode,
    full_refresh: bool = False,
    run_type: str | None = None,
) -> Ingested:
    """Load the pending folders with one ingestion timestamp, then save the state and log the run.

    `full_refresh` first discards bronze and the saved state. Raises `IngestRejectedError`, before
    any table is modified, if the mode is ambiguous or the landing layout is not recognised.
    """
    metadata = landing.metadata()
    mode = resolve_mode(modes, metadata)
    if run_type is None:
        run_type = (
            "full" if mode is IngestMode.BACKFILL or full_refresh else "incremental"
        )

    with (
        lake.run_log.run("ingest", run_type) as run,
        limit_listing_parallelism(lake.spark),
    ):
        folders_by_source = _list_landed_folders(landing)
        if full_refresh:
            lake.discard_bronze()
        state = IngestState.load(lake)
        available = set().union(*folders_by_source.values())
        cursor = state.last_batch_date
        folders = get_pending_folders(
            available, state, mode, metadata and metadata.cutoff
        )
        ingested_at = next_ingest_timestamp(map(lake.bronze.table, SOURCES))

        def load_source(source: str) -> int:
            source_folders = [
                folder for folder in folders if folder in folders_by_source[source]
            ]
            feed = landing.feed(source)
            table = lake.bronze.table(source)
            with run.table(SOURCES[source].bronze_table, "bronze") as table_run:
                table_run.rows_written = (
                    _append_unloaded_folders(feed, source_folders, table, ingested_at)
                    if source_folders
                    else 0
                )
            return table_run.rows_written

        row_counts = run_in_parallel_by_item(lake.spark, load_source, SOURCES)
        result = Ingested(run, ingested_at, folders, row_counts)
        if folders:
            _next_ingest_state(result, state, lake).save(lake)

        run.rows_read = run.rows_written = sum(row_counts.values())
        run.batch_date = date.fromisoformat(result.days[-1]) if result.days else cursor
        run.details = {"mode": mode.value, "folders": folders, "rows": row_counts}
    return result


def reload_folders(
    lake: Lakehouse, landing: Landing, folders: Mapping[str, Sequence[str]]
) -> Ingested:
    """Append redelivered folders in full, with a new ingestion timestamp.

    `folders` maps each source to its folders. Earlier deliveries stay in bronze and the cursor is
    unchanged. The next build processes the reloaded rows like any other newly ingested rows.
    """
    for source, source_folders in folders.items():
        if missing := set(source_folders).difference(landing.feed(source).folders()):
            raise IngestRejectedError(
                f"Landing has no folder {min(missing)} of {source}."
            )
    cursor = IngestState.load(lake).last_batch_date
    ingested_at = next_ingest_timestamp(map(lake.bronze.table, SOURCES))

    def reload_source(source: str) -> int:
        with run.table(SOURCES[source].bronze_table, "bronze") as table_run:
            df = add_ingestion_metadata(
                landing.feed(source).read(sorted(set(folders[source]))), ingested_at
            )
            table_run.rows_written = lake.bronze.table(source).append(df)
        return table_run.rows_written

    with lake.run_log.run("reload", "incremental", batch_date=cursor) as run:
        with limit_listing_parallelism(lake.spark):
            row_counts = run_in_parallel_by_item(
                lake.spark, reload_source, filter(folders.get, folders)
            )
        run.rows_read = run.rows_written = sum(row_counts.values())
        run.details = {"folders": dict(folders)}
    return Ingested(
        run, ingested_at, sorted(set().union(*folders.values())), row_counts
    )


def _next_ingest_state(
    result: Ingested, previous_state: IngestState, lake: Lakehouse
) -> IngestState:
    snapshots = {source: lake.bronze.table(source).snapshot() for source in SOURCES}
    max_updated_at = {
        source: snapshot.newest_time(UPDATED_AT)
        for source, snapshot in snapshots.items()
    }
    days = result.days
    return IngestState(
        last_batch_date=(
            date.fromisoformat(days[-1]) if days else previous_state.last_batch_date
        ),
        processed_folders=previous_state.processed_folders + result.folders,
        total_rows={source: snapshot.rows for source, snapshot in snapshots.items()},
        last_updated_at={
            source: str(ts) for source, ts in max_updated_at.items() if ts
        },
        last_run_id=result.run.run_id,
    )
