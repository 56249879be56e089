"""Tests for bronze ingestion using the batch folder cursor."""

from datetime import date, datetime
from pathlib import Path

import pytest

from cartlake.lakehouse import Lakehouse, next_ingest_timestamp
from cartlake.plans.ingest import (
    IngestState,
    IngestMode,
    IngestRejectedError,
    resolve_mode,
    ingest,
)
from cartlake.schemas import INGESTED_AT, DEFAULT_CUTOFF
from cartlake.sources.landing import Feed, Landing
from cartlake.storage.files import Folder
from tests.shop import (
    append_to_bronze,
    write_to_landing,
    make_item,
    make_order,
    make_seller,
    write_parquet,
)
from tests.support import InjectedFailure, reopen_lakehouse, values

JULY_2 = date(2018, 7, 2)
JULY_5 = date(2018, 7, 5)


@pytest.fixture
def landing(folder) -> Landing:
    """Landing zone with history through the cutoff and two pending batches, the first without orders."""
    landing = Landing(folder / "zone")
    write_to_landing(landing, "_reference", sellers=[make_seller()])
    write_to_landing(
        landing,
        "2018-06-30",
        orders=[make_order("o1"), make_order("o1")],
        order_items=[make_item("o1")],
    )
    write_to_landing(
        landing, "2018-07-02", order_items=[make_item("o2", price="not cleaned")]
    )
    write_to_landing(
        landing, "2018-07-05", orders=[make_order("o2")], order_items=[make_item(None)]
    )
    landing.write_metadata(DEFAULT_CUTOFF)
    return landing


def inject_items_read_failure(monkeypatch) -> None:
    original_read = Feed.read

    def failing_read(feed, folders):
        if feed.location.path.endswith("order_items.parquet"):
            raise InjectedFailure
        return original_read(feed, folders)

    monkeypatch.setattr(Feed, "read", failing_read)


def test_backfill_stops_at_cutoff_and_adds_ingestion_metadata(lake, landing):
    result = ingest(lake, landing, IngestMode.BACKFILL)
    assert result.folders == ["_reference", "2018-06-30"]
    source_file_predicate = "_source_file LIKE '%/orders.parquet/batch=2018-06-30/%'"
    metadata_rows = values(
        lake.bronze.read("orders"), "_batch_id", "_ingested_at", source_file_predicate
    )
    ingested_at = result.arrived_at.isoformat(timespec="microseconds") + "+00:00"
    assert metadata_rows == [("2018-06-30", ingested_at, True)] * 2
    assert IngestState.load(lake).last_batch_date == DEFAULT_CUTOFF
    assert values(lake.run_log.read(), "run_type", "rows_written") == [("full", 4)]


def test_daily_runs_ingest_one_batch_each_until_none_are_pending(lake, landing):
    IngestState(last_batch_date=DEFAULT_CUTOFF).save(lake)
    results = [
        ingest(reopen_lakehouse(lake), landing, IngestMode.ONCE) for _ in range(3)
    ]
    assert [r.folders for r in results] == [
        ["_reference", "2018-07-02"],
        ["2018-07-05"],
        [],
    ]
    state = IngestState.load(lake)
    assert (state.last_batch_date, state.last_run_id) == (JULY_5, results[1].run.run_id)
    assert state.total_rows["order_items"] == 2
    assert values(lake.bronze.read("order_items"), "price") == ["10", "not cleaned"]
    assert lake.run_log.read().count() == 3


@pytest.mark.parametrize("modes", [[], [IngestMode.BACKFILL, IngestMode.ONCE]])
def test_missing_or_conflicting_modes_are_rejected_without_side_effects(
    lake, landing, modes
):
    append_to_bronze(lake, orders=[make_order()])
    with pytest.raises(IngestRejectedError):
        ingest(lake, landing, *modes, full_refresh=True)
    assert lake.bronze.table("orders").count() == 1
    assert lake.run_log.read().isEmpty()


def test_resolve_mode_without_metadata_defaults_to_all_and_rejects_backfill():
    assert resolve_mode([], metadata=None) is IngestMode.ALL
    with pytest.raises(IngestRejectedError, match="cutoff"):
        resolve_mode([IngestMode.BACKFILL], metadata=None)


def test_full_refresh_resets_bronze_and_ingest_state(lake, landing):
    ingest(lake, landing, IngestMode.ALL)
    ingest(lake, landing, IngestMode.BACKFILL, full_refresh=True)
    assert values(lake.bronze.read("orders"), "order_id") == ["o1", "o1"]
    assert IngestState.load(lake).last_batch_date == DEFAULT_CUTOFF


def test_retry_completes_failed_run_without_duplicates(lake, landing, monkeypatch):
    ingest(lake, landing, IngestMode.BACKFILL)
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        inject_items_read_failure(patch)
        ingest(lake, landing, IngestMode.ALL)
    assert IngestState.load(lake).last_batch_date == DEFAULT_CUTOFF

    ingest(reopen_lakehouse(lake), landing, IngestMode.ALL)
    assert values(lake.bronze.read("orders"), "order_id") == ["o1", "o1", "o2"]
    assert values(lake.bronze.read("order_items"), "order_id") == [None, "o1", "o2"]
    assert IngestState.load(lake).total_rows["orders"] == 3


def test_retrying_failed_run_one_batch_at_a_time_adds_no_duplicates(
    lake, landing, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        inject_items_read_failure(patch)
        ingest(lake, landing, IngestMode.ALL)
    for _ in range(3):
        ingest(reopen_lakehouse(lake), landing, IngestMode.ONCE)
    assert values(lake.bronze.read("orders"), "order_id") == ["o1", "o1", "o2"]


def test_folder_with_invalid_date_is_logged_and_skipped(lake, landing, caplog):
    write_to_landing(landing, "2018-02-30", orders=[make_order("stray")])
    assert ingest(lake, landing, IngestMode.ONCE).days == ["2018-06-30"]
    assert "2018-02-30" in caplog.text


def test_both_landing_layouts_produce_same_bronze_rows(spark, lake, landing, tmp_path):
    by_day = Landing(Folder(spark, str(tmp_path / "by_day")))
    for file in Path(landing.root.path).glob("landing/order*/batch=*/*.parquet"):
        target = (
            tmp_path / "by_day/landing" / file.parent.name[-10:] / file.parents[1].name
        )
        target = target / file.name if "items" in target.name else target
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(file.read_bytes())
    other_lake = Lakehouse(spark, str(tmp_path / "other"))
    assert (
        ingest(lake, landing, IngestMode.ALL).days
        == ingest(other_lake, by_day, IngestMode.ALL).days
    )
    for source in ("orders", "order_items"):
        by_source_df, by_day_df = (
            lakehouse.bronze.read(source).drop(INGESTED_AT, "_source_file")
            for lakehouse in (lake, other_lake)
        )
        assert values(by_source_df) == values(by_day_df)


def test_accepts_empty_landing_and_rejects_unknown_layout(lake, folder):
    landing = Landing(folder / "zone")
    assert ingest(lake, landing, IngestMode.ALL).folders == []
    append_to_bronze(lake, orders=[make_order()])
    write_parquet(
        Path(landing.root.path, "landing", "01.06.2018", "orders.parquet"),
        [make_order()],
    )
    with pytest.raises(IngestRejectedError, match="not empty"):
        ingest(lake, landing, IngestMode.ALL, full_refresh=True)
    assert lake.bronze.table("orders").count() == 1


def test_ingest_timestamp_increases_despite_clock_skew(lake):
    append_to_bronze(
        lake, orders=[make_order(_ingested_at="2999-01-01T00:00:00.000000+00:00")]
    )
    assert next_ingest_timestamp(lake.bronze.tables()) == datetime(
        2999, 1, 1, microsecond=1
    )
