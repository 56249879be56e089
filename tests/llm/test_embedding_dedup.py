from math import inf, nan

import numpy as np
import pytest

from cartlake.llm.embedding_dedup import calibrate, embedding_groups
from cartlake.session import create_local_dataframe
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.support import values

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_similarity(
    vectors: np.ndarray, similarity: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return similarity * vectors + np.sqrt(1 - similarity**2) * orthogonal


def test_links_and_groups_match_brute_force_with_skewed_group_sizes(spark):
    rng = np.random.default_rng(0)
    centres = l2_normalize(rng.standard_normal((400, 32)))
    dense_cluster = make_vectors_at_similarity(centres[[0] * 300], 0.997, rng)
    near = make_vectors_at_similarity(centres[1:80], 0.985, rng)
    far = make_vectors_at_similarity(centres[80:160], 0.949, rng)
    vectors = np.vstack([centres, dense_cluster, 3 * near, far, centres[:40]])
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    groups_df = embedding_groups(
        create_local_dataframe(spark, enumerate(vectors.tolist()), SCHEMA), cell_size=50
    )
    assert values(groups_df) == [
        (vec_id, n_links, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, n_links in enumerate(adjacency.sum(axis=1).tolist())
    ]


def test_recall_at_similarity_threshold_matches_calibration(spark):
    rng = np.random.default_rng(1)
    centres = l2_normalize(rng.standard_normal((1500, 64)))
    vectors = np.vstack([centres, make_vectors_at_similarity(centres, 0.9501, rng)])
    vectors_df = create_local_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    assert (
        np.mean(
            values(embedding_groups(vectors_df, recall=0.98, cell_size=100), "n_links")
        )
        > 0.97
    )


def test_borderline_pairs_are_compared_in_double_precision(spark):
    rng = np.random.default_rng(2)
    centres = l2_normalize(rng.standard_normal((100, 64)))
    above = make_vectors_at_similarity(centres[:50], 0.95 + 1e-12, rng)
    below = make_vectors_at_similarity(centres[50:], 0.95 - 1e-12, rng)
    vectors = np.vstack([centres, 1e300 * above, below, centres[:10]])
    groups_df = embedding_groups(
        create_local_dataframe(spark, enumerate(vectors.tolist()), SCHEMA),
        recall=0.99999,
    )
    linked = [(2 if vec_id < 10 else 1, vec_id) for vec_id in range(50)]
    singletons = [(0, vec_id) for vec_id in range(200)]
    expected = [*linked, *singletons[50:100], *linked, *singletons[150:], *linked[:10]]
    assert [row[1:3] for row in values(groups_df)] == expected


def test_calibration_adapts_to_cell_count_and_target_recall():
    baseline = calibrate(0.95, 0.9, 16)
    assert baseline.layouts < calibrate(0.95, 0.9, 4096).layouts
    assert baseline.min_collisions > calibrate(0.95, 0.999, 16).min_collisions
    with pytest.raises(ValueError):
        calibrate(0.95, 1.0, 16)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (21, [1e-300, 2e-300]),
    ]
    vectors_df = create_local_dataframe(
        spark, [*enumerate(invalid_vectors), *valid_rows, (22, [1.0, 2.0, 0.0])], SCHEMA
    )
    assert values(
        embedding_groups(
            with_conflicting_columns(vectors_df, "node", "kept", "n_links")
        )
    ) == [
        (None, 3, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (22, 0, 22, True),
    ]
    assert embedding_groups(vectors_df.limit(0)).collect() == []
