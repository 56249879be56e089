import random
from collections import Counter

import pytest
from pyspark.sql.functions import length

from cartlake.llm.mixing import (
    assign_cyclic_weights,
    compute_mix_allocations,
    mix_sources,
)
from cartlake.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import values

SCHEMA = "doc_id long, text string, source string"
SOURCES = {
    "B": 2,
    "a": 3_000,
    "b": 400,
    "z": 30,
    "é": 900,
    "～": 50,
    "😀": 500,
    None: 200,
}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    sources = [source for source, count in SOURCES.items() for _ in range(count)]
    random_rows = [
        (doc_id, "w " * rng.randint(0, 40), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_case_rows = [(-1 - i, text, "b") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [*random_rows, *edge_case_rows]


def compute_reference_targets(sizes: Counter, weights: dict, budget: float) -> dict:
    capped = set()
    while True:
        remaining_budget = budget * sizes.total() - sum(
            3 * sizes[source] for source in capped
        )
        total_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: remaining_budget * weights[source] / total_weight
            for source in weights.keys() - capped
        }
        if not (
            over_cap := {
                source
                for source, target in targets.items()
                if target > 3 * sizes[source]
            }
        ):
            return targets | {source: 3 * sizes[source] for source in capped}
        capped |= over_cap


def test_allocations_meet_source_targets_and_are_monotonic_in_budget(spark, rows):
    docs = create_local_dataframe(spark, rows, SCHEMA)
    budgets = [0.1, 1.0, 2.5, 4.0]
    allocations = compute_mix_allocations(
        docs, assign_cyclic_weights(docs, [5, 2, 1]), budgets
    ).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(zip(SOURCES, [5, 2, 1] * 3, strict=False))
    previous_allocations = Counter()
    for budget in budgets:
        targets, allocated_by_source = (
            compute_reference_targets(sizes, weights, budget),
            Counter(),
        )
        budget_allocations = [row for row in allocations if row.budget == budget]
        assert len(budget_allocations) == len(rows)
        for row in budget_allocations:
            assert row.source_size == sizes[row.source]
            assert abs(row.target - targets[row.source]) < 1e-6
            assert previous_allocations[row.doc_id] <= row.taken <= 3 * row.size
            previous_allocations[row.doc_id] = row.taken
            allocated_by_source[row.source] += row.taken
        assert all(
            abs(allocated_by_source[source] - target) <= 21
            for source, target in targets.items()
        )


def test_mix_matches_allocated_copies_regardless_of_partitioning(spark, rows):
    docs = create_local_dataframe(
        spark, [*rows, *rows[:500], (None, "no id", "a")], SCHEMA
    )
    weights = assign_cyclic_weights(docs, [5, 2, 1])
    expected_copies = Counter()
    for row in compute_mix_allocations(docs, weights).collect():
        expected_copies[row.doc_id] += row.copies
    docs = with_conflicting_columns(
        docs.repartition(5), "origin", "draw", "row", "size", "weight"
    )
    mixed = mix_sources(docs, weights)
    assert mixed.columns == docs.columns
    assert Counter(values(mixed, "doc_id")) == expected_copies


def test_custom_size_column_with_unweighted_and_empty_sources(spark):
    input_rows = [(1, "abcd" * 500_000, "a"), (2, "ef", "b"), (3, None, "c")]
    weights = create_local_dataframe(
        spark, [("a", 1), ("c", 9), ("absent", 5)], "source string, weight int"
    )
    allocations = compute_mix_allocations(
        create_local_dataframe(spark, input_rows, SCHEMA), weights, size=length("text")
    )
    assert values(allocations, "doc_id", "size", "target", "copies") == [
        (1, 2_000_000, 2_000_002.0, 1),
        (2, 2, 0.0, 0),
        (3, 0, 0.0, 0),
    ]
    assert compute_mix_allocations(make_documents(spark, []), weights).collect() == []
