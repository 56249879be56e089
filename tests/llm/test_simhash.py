import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cartlake.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from cartlake.llm.vantage_tree import VantageTree, split_into_subspaces
from cartlake.session import changed_settings, create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    find_connected_components,
    prose,
    load_sample_texts,
    with_conflicting_columns,
    split_words,
)
from tests.support import values


def plain_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum((2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts))


def make_clustered_points() -> np.ndarray:
    """Generate random points, chains with 3-6 bit steps, and a dense cluster (a third of the data)."""
    rng, points = random.Random(3), []
    for _ in range(400):
        point = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 9])):
            points.append(point)
            point ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 6)))
    points += [
        points[0] ^ sum(1 << bit for bit in rng.sample(range(24), 4))
        for _ in range(800)
    ]
    return np.unique(np.array(points, np.uint64))


@pytest.mark.parametrize(
    ("trees", "max_distance"), [(1, 4), (2, 4), (3, 4), (3, 5), (3, 3)]
)
def test_sharding_preserves_connected_components(spark, trees, max_distance):
    points = make_clustered_points()
    signed = points.view(np.int64)
    nodes = create_local_dataframe(spark, zip(signed.tolist()), "node long")
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 97}):
        links = link_fingerprints(nodes, max_distance, trees, shard_size=400).collect()
    near_pairs = np.argwhere(np.bitwise_count(points[:, None] ^ points) <= max_distance)
    node_ids = signed.tolist()
    assert find_connected_components(node_ids, links) == find_connected_components(
        node_ids, signed[near_pairs].tolist()
    )


def test_triangle_inequality_prunes_most_comparisons():
    points = np.random.default_rng(0).integers(0, 1 << 64, 50_000, np.uint64)
    subspace = split_into_subspaces(4, 3)[0]
    tree = VantageTree(points, subspace.mask, 64)
    visits = tree.visits(points, subspace.reach)
    n_comparisons = sum(
        len(tree.leaves[leaf]) * len(queries) for leaf, queries in visits
    )
    assert n_comparisons < 0.05 * len(points) ** 2


def test_groups_match_brute_force(spark):
    long_text = prose(1, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *load_sample_texts(spark),
        long_text,
        long_text.upper() + " more",
        "a b c d",
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    pairs = combinations(range(len(texts)), 2)
    near_pairs = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = find_connected_components(range(len(texts)), near_pairs)
    docs = with_conflicting_columns(
        make_documents(spark, texts), "node", "fingerprint", "component_id"
    )
    assert values(near_duplicate_groups(docs)) == [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in enumerate(fingerprints)
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in near_pairs)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    first, second, third = (prose(seed, 3_000) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (None, first),
        (7, f"{first} end"),
        (5, second),
        (None, third),
    ]
    docs = create_local_dataframe(
        spark, [*rows, (9, None), (8, "")], "doc_id long, text string"
    )
    assert values(near_duplicate_groups(docs), "component_id") == [
        None,
        5,
        5,
        5,
        5,
        5,
        8,
        8,
    ]
    docs = with_conflicting_columns(docs, "identity", "row", "copies")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id", "text") == [
        (None, third),
        *sorted([(5, first), (5, second)]),
        (8, ""),
    ]


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
