"""Test stream recovery by failing after a batch is written but before Spark commits it."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cartlake.audits.restatement import drift_report
from cartlake.models.silver import INGESTION_PRECEDENCE
from cartlake.models.warehouse import (
    DAILY_SALES,
    ITEMS,
    QUARANTINE,
    Derived,
    with_upstream,
)
from cartlake.schemas import INGESTED_AT
from cartlake.sources.landing import Landing
from cartlake.storage.keyed import KeyedTable
from cartlake.streaming.ingest import (
    DAY_PARTITION,
    deduplicate_stream,
    landing_to_bronze,
    get_new_records,
)
from cartlake.streaming.job import StreamJob, read_bronze_stream, run_streams
from cartlake.streaming.monitor import MONITOR_KEY, monitor_arrivals
from cartlake.streaming.warehouse import bronze_to_warehouse
from tests.odd_data import make_edge_case_rows
from tests.shop import (
    make_bronze,
    write_to_landing,
    frame,
    make_item,
    make_order,
    run,
    version,
    write_parquet,
)
from tests.support import InjectedFailure, values

NUM_BATCHES = 3


@pytest.fixture
def streamed(spark, tmp_path):
    def make_stream(source: str, rows: list[dict], session=spark):
        for batch_id in range(NUM_BATCHES):
            write_parquet(tmp_path / source, rows[batch_id::NUM_BATCHES])
        return read_bronze_stream(
            session, str(tmp_path / source), source, files_per_batch=1
        )

    return make_stream


def run_with_injected_failure(job: StreamJob) -> None:
    def write_then_fail(batch_df, batch_id):
        job.write_batch(batch_df, batch_id)
        if batch_id == 1:
            raise InjectedFailure("on purpose")

    with pytest.raises(StreamingQueryException, match="on purpose"):
        replace(job, write_batch=write_then_fail).catch_up()
    job.catch_up()


def test_landing_files_are_ingested_into_bronze_exactly_once(lake, folder):
    landing = Landing(folder / "zone")
    job = landing_to_bronze(lake, landing, "orders", files_per_batch=1)
    job.catch_up()
    for day in ("2018-06-01", "2018-06-01", "2018-06-02"):
        write_to_landing(landing, day, orders=[make_order()])
    run_with_injected_failure(job)
    for day in ("2017-01-01", "2018-02-30", "_hold"):
        write_parquet(
            Path(landing.root.path, "landing", day, "orders.parquet"), [make_order()]
        )
    job.catch_up()
    batch_ids = values(lake.bronze.read("orders"), "_batch_id")
    assert batch_ids == ["2017-01-01", "2018-06-01", "2018-06-01", "2018-06-02"]


def test_all_running_streams_stop_when_one_fails(spark, folder, streamed):
    def fail_batch(batch_df, batch_id):
        raise InjectedFailure("on purpose")

    stream_df = streamed("orders", [make_order()] * NUM_BATCHES)
    jobs = [
        StreamJob(stream_df, lambda *_: None, folder / "ok"),
        StreamJob(stream_df, fail_batch, folder / "bad"),
    ]
    with pytest.raises(StreamingQueryException, match="on purpose"):
        run_streams(jobs, every="1 second")
    assert spark.streams.active == []


def test_redelivered_rows_are_deduplicated(spark, folder, streamed):
    rows = make_edge_case_rows("order_payments", 20)
    rows += [row | run(30) for row in rows]
    output_folder = folder / "table"
    run_with_injected_failure(
        deduplicate_stream(
            streamed("order_payments", rows), output_folder, folder / "progress"
        )
    )
    expected_df = frame(spark, "order_payments", rows).drop(INGESTED_AT).distinct()
    assert values(spark.read.parquet(output_folder.path).drop(DAY_PARTITION)) == values(
        expected_df
    )


def test_deduplication_scans_only_partitions_in_batch(spark, folder):
    rows = [
        make_order(_batch_id=day) for day in ("2016-01-01", "2017-01-01", "2018-01-01")
    ]
    existing_df = get_new_records(frame(spark, "orders", rows), folder)
    existing_df.write.partitionBy(DAY_PARTITION).mode("append").parquet(folder.path)
    new_df = get_new_records(
        frame(spark, "orders", [rows[0], rows[2], make_order("new")]), folder
    )
    assert values(new_df, "order_id") == ["new"]
    scanned_partitions = {file.split("/")[-2][-10:] for file in new_df.inputFiles()}
    assert scanned_partitions == {"2016-01-01", "2018-01-01"}


def test_out_of_order_streams_match_full_build(spark, lake, streamed):
    rows_by_source = {
        source: make_edge_case_rows(source, 60)
        for source in ("orders", "order_items", "customers")
    }
    streams = {
        source: streamed(source, rows) for source, rows in rows_by_source.items()
    }
    run_with_injected_failure(bronze_to_warehouse(lake, streams, [DAILY_SALES]))
    full_build = Derived(spark, make_bronze(spark, **rows_by_source))
    assert (
        values(drift_report(lake.warehouse, full_build, with_upstream([DAILY_SALES])))
        == []
    )


def test_corrected_order_item_is_removed_from_quarantine(lake, streamed):
    rows = [
        make_item(line="1", price="-10", **version(9)),
        make_item(line="2", price="10", **version(9)),
        make_item(line="1", price="10", **run(2)),
        make_item(line="2", price="?", **run(2)),
    ]
    streams = {"order_items": streamed("order_items", rows)}
    run_with_injected_failure(
        bronze_to_warehouse(lake, streams, [QUARANTINE], INGESTION_PRECEDENCE)
    )
    assert values(lake.warehouse.read(ITEMS), "order_item_id", "price") == [
        (1, 10),
        (2, None),
    ]
    assert values(lake.warehouse.read(QUARANTINE), "order_item_key") == ["o1-2"]


def test_batch_written_before_failure_is_not_upserted_again(
    lake, streamed, monkeypatch
):
    original_upsert = KeyedTable.upsert
    upsert_counts = []

    def upsert_spy(*args, **kwargs) -> int:
        upsert_counts.append(original_upsert(*args, **kwargs))
        return upsert_counts[-1]

    monkeypatch.setattr(KeyedTable, "upsert", upsert_spy)
    items_stream = streamed(
        "order_items", [make_item(line=str(i)) for i in range(NUM_BATCHES)]
    )
    run_with_injected_failure(bronze_to_warehouse(lake, {"order_items": items_stream}))
    assert (upsert_counts, lake.warehouse[ITEMS].count()) == ([1, 1, 1], 3)


def test_monitor_counts_each_ingested_order_item_exactly_once(folder, streamed):
    rows = [
        make_item(),
        make_item(),
        make_item(None),
        make_item(price="-1", freight=""),
        make_item(line="?"),
    ]
    rows += [
        make_item(_batch_id="2018-06-02", **run(2)),
        make_item(_batch_id="?", **run(2)),
    ]
    counts_table = KeyedTable(folder / "counts", MONITOR_KEY)
    make_items_stream = partial(streamed, "order_items", rows)
    run_with_injected_failure(
        monitor_arrivals(make_items_stream, counts_table, folder / "progress")
    )
    daily_counts = values(
        counts_table.read(), "day(arrival_date)", "* EXCEPT (arrival_date)"
    )
    assert daily_counts == [(1, 5, 2, 1, 1, 0), (2, 2, 0, 0, 0, 1)]
