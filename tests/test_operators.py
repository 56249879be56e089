"""Tests comparing generic operators with plain Python or simpler built-in Spark equivalents."""

import random
import statistics
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from cartlake.operators.components import connected_components
from cartlake.operators.cube import aggregate_cube
from cartlake.operators.diff import diff_by_key
from cartlake.operators.joins import skew_join, matching, anti_join
from cartlake.operators.latest import latest_by_key, filter_newer_records
from cartlake.operators.median import exact_median
from cartlake.session import create_local_dataframe
from tests.support import assert_same_rows, values


def make_random_rows(count: int, *choices: list) -> list[tuple]:
    choose = random.Random(count).choice
    return [tuple(map(choose, choices)) for _ in range(count)]


def test_latest_by_key_keeps_highest_ranked_row_intact(spark):
    rows = make_random_rows(
        200, list(range(40)), ["a", "B", "é", "😀", "", None], [1, 2, None]
    )

    def sort_key(row):
        return [(value is not None, value) for value in (row[2], row[1])]

    expected = {row[0]: row for row in sorted(rows, key=sort_key)}.values()
    versions_df = create_local_dataframe(
        spark, rows, "key INT, text STRING, version INT"
    ).repartition(3)
    assert_same_rows(
        latest_by_key(versions_df, ["key"], ["version"]).collect(), expected
    )


@pytest.mark.parametrize("columns", [["key"], ["a"], ["b", "key"]])
def test_column_pruning_does_not_change_latest_rows(spark, columns):
    rows = make_random_rows(100, list(range(9)), *[[0, 1, None]] * 4)
    versions_df = create_local_dataframe(
        spark, rows, "key INT, a INT, b INT, c INT, version INT"
    )
    expected_df = latest_by_key(versions_df, ["key"], ["version"]).select(*columns)
    assert values(latest_by_key(versions_df, ["key"], ["version"], columns)) == values(
        expected_df
    )


def test_filter_newer_records_keeps_new_keys_and_strictly_newer_versions(spark):
    schema = "key STRING, version INT"
    incoming_df = create_local_dataframe(
        spark, [("higher", 3), ("equal", 2), ("lower", 1), ("new", 0)], schema
    )
    existing_df = create_local_dataframe(
        spark, [("higher", 2), ("equal", 2), ("lower", 2), ("idle", 2)], schema
    )
    assert values(
        filter_newer_records(incoming_df, existing_df, "key", ["version"]), "key"
    ) == ["higher", "new"]


def test_null_keys_never_match_and_semi_and_anti_joins_do_not_fan_out(spark):
    left_df = create_local_dataframe(
        spark, [("a",), ("a",), ("b",), (None,)], "key STRING"
    )
    right_df = create_local_dataframe(
        spark, [("a", 1), (None, 2)], "key STRING, found INT"
    )
    assert values(skew_join(left_df, right_df, "key")) == [
        (None, None),
        ("a", 1),
        ("a", 1),
        ("b", None),
    ]
    assert values(matching(left_df, right_df.union(right_df), "key"), "key") == [
        "a",
        "a",
    ]
    assert values(anti_join(left_df, right_df.union(right_df), "key"), "key") == [
        None,
        "b",
    ]


@pytest.mark.parametrize("bucket_width", [0.01, 3, 1e6])
def test_median_is_exact_at_any_bucket_width(spark, bucket_width):
    rows = make_random_rows(
        90, [*range(12), None], [-7.5, -1.0, 0.0, 0.0, 2.25, 3.0, 80.0, None]
    )
    non_null_rows = [(group, value) for group, value in rows if value is not None]
    expected = {
        g: statistics.median(v for group, v in non_null_rows if group == g)
        for g, _ in non_null_rows
    }
    medians_df = exact_median(
        create_local_dataframe(spark, rows, "g INT, v DOUBLE"), ["g"], "v", bucket_width
    )
    assert dict(medians_df.collect()) == expected


def test_aggregate_cube_matches_builtin_cube_with_distinct_counts(spark):
    dimension, ids = [0, 1, 2], [*range(15), None]
    rows = make_random_rows(300, dimension, dimension, dimension, ids, ids, [1, 5, 20])
    facts_df = create_local_dataframe(
        spark, rows, "x INT, y INT, z INT, a INT, b INT, amount BIGINT"
    )
    totals_df = aggregate_cube(
        facts_df, ("x", "y", "z"), {"n_a": "a", "n_b": "b"}, {"total": "amount"}
    )
    aggregations = [count_distinct("a"), count_distinct("b"), F.sum("amount")]
    assert values(totals_df) == values(facts_df.cube("x", "y", "z").agg(*aggregations))


def test_connected_components_handles_chain_star_and_cycle_graphs(spark):
    chain = random.Random(1).sample(range(60), 60)
    star = [(150, leaf) for leaf in range(100, 150)]
    cycle = [(200, 201), (201, 202), (202, 200)]
    edges_df = create_local_dataframe(
        spark, [*pairwise(chain), *star, *cycle, *cycle, (300, 300)], "a INT, b INT"
    )
    expected = {
        node: node // 100 * 100 for node in (*range(1, 60), *range(101, 151), 201, 202)
    }
    assert dict(connected_components(edges_df).collect()) == expected


def test_diff_by_key_uses_null_safe_equality(spark):
    actual_df = create_local_dataframe(
        spark, [(1, None), (2, "a"), (3, None), (4, "a")], "k INT, v STRING"
    )
    expected_df = create_local_dataframe(
        spark, [(1, None), (2, "a"), (3, "a"), (5, None)], "k INT, v STRING"
    )
    differences = values(diff_by_key(actual_df, expected_df, "k"))
    assert differences == [(3, "different"), (4, "extra"), (5, "missing")]
