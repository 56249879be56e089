"""Vantage-point trees for Hamming distance search over 64-bit integers (Yianilos, 1993)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

VANTAGE_TRIALS = 5


class BitSubspace(NamedTuple):
    """The bit mask a tree uses to compute distances, and its search radius (`reach`)."""

    mask: np.uint64
    reach: int


def split_into_subspaces(max_distance: int, num_trees: int) -> list[BitSubspace]:
    """Partition the bits across trees so that at least one finds each pair within `max_distance`.

    A pair outside every tree's search radius differs in more than `max_distance` bits. Distances
    from a vantage point concentrate around the mean, so a small radius prunes far more effectively.
    """
    num_trees = min(num_trees, max_distance + 1)
    return [
        BitSubspace(
            np.uint64(sum(1 << bit for bit in range(tree_index, 64, num_trees))),
            (max_distance - tree_index) // num_trees,
        )
        for tree_index in range(num_trees)
    ]


class _SplitNode(NamedTuple):
    """Routes points within `radius` of `vantage` to node `inner`, and the rest to `inner + 1`."""

    vantage: np.uint64
    radius: int
    inner: int


def _best_split(points: np.ndarray) -> tuple[np.uint64, int, np.ndarray]:
    """Choose the vantage point with the highest distance variance and the most balanced radius."""
    candidates = points[np.linspace(0, len(points) - 1, VANTAGE_TRIALS, dtype=int)]
    distances = np.bitwise_count(candidates[:, None] ^ points)
    best = distances.var(axis=1).argmax()
    cumulative_counts = np.cumsum(np.bincount(distances[best]))
    radius = int(np.abs(2 * cumulative_counts - len(points)).argmin())
    return candidates[best], radius, distances[best] <= radius


class VantageTree:
    """Partitions `points` until each leaf has at most `leaf_size` points or only identical ones."""

    def __init__(self, points: np.ndarray, mask: np.uint64, leaf_size: int):
        self.leaves: list[np.ndarray] = []
        self._mask = mask
        self._nodes: list[_SplitNode | int] = [0]
        stack = [(0, np.arange(len(points)))]
        while stack:
            node_id, point_ids = stack.pop()
            if len(point_ids) > leaf_size:
                vantage, radius, inside = _best_split(points[point_ids] & mask)
                if not inside.all():
                    inner_id = len(self._nodes)
                    self._nodes[node_id] = _SplitNode(vantage, radius, inner_id)
                    self._nodes += [0, 0]
                    stack += [
                        (inner_id, point_ids[inside]),
                        (inner_id + 1, point_ids[~inside]),
                    ]
                    continue
            self._nodes[node_id] = len(self.leaves)
            self.leaves.append(point_ids)

    def visits(
        self, queries: np.ndarray, search_radius: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf index, query indices) for leaves that may have a point within `search_radius`.

        By the triangle inequality, the distances from two neighbors to a vantage point differ by at
        most `search_radius`. With a radius of 0, each query visits only the leaf it belongs to.
        """
        queries = queries & self._mask
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node_id, query_ids = stack.pop()
            node = self._nodes[node_id]
            if not len(query_ids):
                continue
            if isinstance(node, int):
                yield node, query_ids
                continue
            distances = np.bitwise_count(queries[query_ids] ^ node.vantage)
            stack.append(
                (node.inner, query_ids[distances <= node.radius + search_radius])
            )
            stack.append(
                (node.inner + 1, query_ids[distances + search_radius > node.radius])
            )
