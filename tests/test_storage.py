import random
import re
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from cartlake.session import create_local_dataframe
from cartlake.storage.editions import get_current_version_folder, new_edition
from cartlake.storage.journal import Journal
from cartlake.storage.keyed import KeyedTable
from cartlake.storage.run_log import RunLog
from cartlake.storage.scratch import (
    materialize,
    temporary_folder,
    create_scratch_folder,
)
from cartlake.storage.tables import MissingTableError, Table
from tests.shop import frame, make_order, run
from tests.support import InjectedFailure, get_executed_plan, values


@pytest.fixture
def pairs(spark):
    return lambda rows: create_local_dataframe(
        spark, dict(rows).items(), "key INT, value INT"
    )


def test_unwritten_table_does_not_exist(folder):
    table = Table(folder)
    assert (table.exists(), table.count(), table.watermark()) == (False, 0, None)
    with pytest.raises(MissingTableError):
        table.read()


def test_failed_overwrite_preserves_existing_rows(spark, folder, pairs):
    Table(folder).overwrite(pairs({1: 1}))
    failing_df = spark.range(8).selectExpr(
        "id AS key", "if(id = 7, raise_error('stop'), 0) AS value"
    )
    with pytest.raises(PySparkException):
        Table(folder).overwrite(failing_df)
    assert values(Table(folder).read()) == [(1, 1)]


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, folder):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made up for the test: the executor is gone")

    table = Table(folder)
    assert (
        table.append(spark.range(0, 1000, 1, 2).mapInArrow(fail_once, "id BIGINT"))
        == 1000
    )
    assert values(table.read(), "id") == list(range(1000))


def test_reads_have_snapshot_isolation(folder, pairs):
    table = Table(folder)
    table.overwrite(pairs({1: 1}))
    snapshot_df = table.read()
    table.overwrite(pairs({2: 2}))
    table.tidy()
    assert (values(snapshot_df), values(table.read())) == ([(1, 1)], [(2, 2)])


def test_incremental_read_scans_only_new_files(spark, folder):
    table = Table(folder)
    table.append(frame(spark, "orders", [make_order("old", **run(1))]))
    old_files = set(table.read().inputFiles())
    watermark = table.watermark()
    assert watermark == datetime(2018, 7, 1, 3)
    assert table.arrivals(watermark) is None

    table.append(frame(spark, "orders", [make_order("new", **run(2))]))
    assert values(table.arrivals(watermark), "order_id") == ["new"]
    assert old_files.isdisjoint(table.arrivals(watermark).inputFiles())


def test_compaction_preserves_progress_markers(folder, pairs):
    table = Table(folder)
    table.append(pairs({1: 1}), {"daily": "monday", "stream": 7})
    table.append(pairs({2: 2}), {"daily": "tuesday"})
    table.compact()
    assert Table(folder).snapshot().marks == {"daily": "tuesday", "stream": 7}
    assert values(table.read()) == [(1, 1), (2, 2)]


def test_append_snapshot_metadata_does_not_grow_with_history(folder, pairs):
    table, df = Table(folder), pairs({1: 1})
    for batch_id in range(50):
        table.append(df, {"stream": batch_id})
    snapshot_files = sorted(Path(folder.path, "_snapshots").glob("*.json"))
    fifth, fiftieth = (
        re.sub("[0-9a-f]+", "", snapshot_files[i].read_text()) for i in (4, 49)
    )
    assert fifth == fiftieth and Table(folder).count() == 50


def test_upserts_match_dict_semantics(folder, pairs):
    rng = random.Random(7)
    keys = [*range(20), *[None] * 5]
    expected = dict.fromkeys(keys[6:], 0)
    KeyedTable(folder, "key").overwrite(pairs(expected))
    for step in range(1, 7):
        upserts = dict.fromkeys(rng.sample(keys, 4), step)
        deletes = {key: None for key in rng.sample(keys, 3) if key not in upserts}
        table = KeyedTable(folder, "key", nullable_key=True)
        assert table.upsert(pairs(upserts), pairs(deletes)) == len(upserts | deletes)
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        assert dict(table.read().collect()) == expected
    assert table.count() == len(expected)
    table.compact()
    assert dict(table.read().collect()) == expected


def test_upsert_writes_only_changed_rows(folder, pairs):
    table = KeyedTable(folder, "key")
    table.overwrite(pairs(dict.fromkeys(range(98), 0)))
    initial_snapshot = table.snapshot()
    table.upsert(pairs({5: 1, 500: 1}))
    changes, base = table.parts(table.snapshot())
    assert (base, changes.rows) == (initial_snapshot, 2)
    assert values(table.upserted_since(initial_snapshot.version)) == [(5, 1), (500, 1)]
    assert values(table.changed_since(initial_snapshot.version)) == [
        (5, 0),
        (5, 1),
        (500, 1),
    ]


def test_read_merges_accumulated_changes_with_single_join(folder, pairs):
    table = KeyedTable(folder, "key")
    table.overwrite(pairs(dict.fromkeys(range(500), 0)))
    for version in range(2, 8):
        table.upsert(
            pairs({0: version, version: version}), removed=pairs({version - 1: None})
        )
    assert get_executed_plan(table.read()).count("Join") == 1
    assert values(table.read().filter("key < 9")) == [(0, 7), (7, 7), (8, 0)]
    assert values(table.upserted_since(3)) == [(0, 7), (7, 7)]
    assert values(table.changed_since(6)) == [(0, 6), (0, 7), (6, 6), (7, 0), (7, 7)]


def test_lookup_does_not_match_stale_values(folder, pairs):
    table = KeyedTable(folder / "table", "key")
    table.overwrite(pairs({1: 7, 2: 7}))
    table.upsert(pairs({1: 8}))
    assert values(table.matching(pairs({0: 7}), "value", folder / "work")) == [(2, 7)]


def test_incremental_read_excludes_row_replaced_by_older_record(spark, folder):
    table = KeyedTable(folder, "order_id")
    table.overwrite(
        frame(spark, "orders", [make_order("o1", **run(5)), make_order("o2", **run(5))])
    )
    table.upsert(frame(spark, "orders", [make_order("o1", **run(1))]))
    assert values(table.arrivals(datetime(2018, 7, 3)), "order_id") == ["o2"]


def test_watermark_is_max_ingestion_time_of_current_rows(spark, folder):
    def make_orders_df(**run_days: int):
        return frame(
            spark,
            "orders",
            [make_order(order_id, **run(day)) for order_id, day in run_days.items()],
        )

    table = KeyedTable(folder, "order_id")
    table.overwrite(make_orders_df(a=1, b=3, c=5))
    steps = [
        (make_orders_df(), make_orders_df(c=5), 3),
        (make_orders_df(b=2), None, 2),
        (make_orders_df(d=9), None, 9),
    ]
    for upserts_df, deletes_df, expected_day in [
        *steps,
        (make_orders_df(), make_orders_df(d=9), 2),
    ]:
        table.upsert(upserts_df, deletes_df)
        assert table.watermark() == datetime(2018, 7, expected_day, 3)
    table.upsert(make_orders_df(), removed=make_orders_df(a=1, b=2))
    assert table.watermark() is None


def test_empty_upsert_does_not_create_new_version(folder, pairs):
    table = KeyedTable(folder, "key")
    table.overwrite(pairs({1: 1}))
    assert (table.upsert(pairs({})), table.snapshot().version) == (0, 1)


def test_change_history_is_unavailable_across_overwrite(folder, pairs):
    table = KeyedTable(folder, "key")
    table.overwrite(pairs({1: 1}))
    table.overwrite(pairs({1: 2}))
    assert table.upserted_since(1) is None and table.changed_since(1) is None
    assert table.upserted_since(2).isEmpty()


def test_cleanup_removes_only_folders_written_by_current_run(folder, pairs):
    Table(folder).overwrite(pairs({1: 0}))
    previous_run_snapshot = Table(folder).snapshot()
    table = Table(folder)
    for value in range(1, 4):
        table.overwrite(pairs({1: value}))
    assert len(table.superseded_folders()) == 2
    table.tidy()
    assert table.superseded_folders() == [previous_run_snapshot.folder]


def test_second_commit_from_same_base_version_fails(folder):
    first_writer = Journal(folder)
    second_writer = Journal(folder)
    first_writer.add({"writer": 1}, after=0)
    with pytest.raises(FileExistsError):
        second_writer.add({"writer": 2}, after=0)
    assert second_writer.latest() == {"writer": 1}


def test_uncommitted_version_never_becomes_current(folder):
    with new_edition(folder) as committed_folder:
        committed_folder.create()
    with pytest.raises(InjectedFailure), new_edition(folder):
        raise InjectedFailure
    assert get_current_version_folder(folder).path == committed_folder.path


def test_run_that_raises_is_logged_as_failed(folder):
    log = RunLog(folder / "log")
    assert log.read().isEmpty()
    with log.run("ingest", "full") as successful_run:
        successful_run.rows_written = 3
    with pytest.raises(InjectedFailure), log.run("build", "incremental"):
        raise InjectedFailure("halfway")
    entries = values(
        log.read(), "job", "rows_written", "succeeded", "contains(details, 'halfway')"
    )
    assert entries == [("build", 0, False, True), ("ingest", 3, True, False)]


def test_temporary_data_is_written_to_checkpoint_dir_and_cleaned_up(spark, pairs):
    with temporary_folder(spark, "trial") as temp_folder:
        file, *_ = materialize(pairs({1: 1}), temp_folder).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in file
    assert not Path(temp_folder.path).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "rows"
        )
