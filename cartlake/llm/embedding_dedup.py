"""Near-duplicate embedding detection by collision counting in sorted 1-D projections.

Uses the collision test from query-aware LSH (Huang et al., 2015). Two unit vectors collide in a
random projection if one falls in a window centered on the other. Pairs with enough collisions are
verified by exact cosine similarity.

A window covers a fixed fraction of all vectors, so counting over the whole corpus would be
quadratic. Vectors are therefore partitioned into cells (hash buckets) by the signs of additional
projections, in several independent layouts (hash tables), and each cell is processed separately.
The number of layouts and the minimum collision count are both calibrated from the target recall.

Vectors are quantized to 16 bits before the shuffle. The angular error is small and has a known
bound, so only the few pairs within that bound of the threshold need full-precision vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import acos, ceil, comb, erf, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    col,
    concat,
    count,
    exists,
    expr,
    first,
    forall,
    greatest,
    least,
    lit,
    lpad,
    posexplode,
    rint,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from cartlake.llm.linking import UnionFind, with_component_ids
from cartlake.operators.joins import skew_join
from cartlake.storage.scratch import materialize

NUM_PROJECTIONS = 24
# Window half-width, as a multiple of the distance between two vectors exactly at the threshold.
COLLISION_WINDOW = 1.5
QUERY_BLOCK_SIZE = 128
INT16_MAX = 32767


@dataclass(frozen=True)
class Calibration:
    """LSH parameters that achieve the target recall for pairs exactly at `threshold`."""

    threshold: float
    half_window: float
    min_collisions: int
    cuts: int
    layouts: int
    seed: int


def calibrate(
    threshold: float, recall: float, n_cells: float, seed: int = 0
) -> Calibration:
    """Derive LSH parameters from the similarity threshold and target recall.

    The allowed false negative rate is split evenly between pairs that never share a cell and pairs
    with too few collisions.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    max_miss_rate = 1 - sqrt(recall)
    p_collision = erf(COLLISION_WINDOW / sqrt(2))
    collision_pmf = [
        comb(NUM_PROJECTIONS, k)
        * p_collision**k
        * (1 - p_collision) ** (NUM_PROJECTIONS - k)
        for k in range(NUM_PROJECTIONS + 1)
    ]
    min_collisions = int((np.cumsum(collision_pmf) <= max_miss_rate).sum())
    n_hyperplanes = ceil(log2(max(n_cells, 2)))
    p_same_cell = (1 - acos(threshold) / pi) ** n_hyperplanes
    n_layouts = ceil(log(max_miss_rate) / log(1 - p_same_cell))
    half_window = COLLISION_WINDOW * sqrt(2 - 2 * threshold)
    return Calibration(
        threshold, half_window, min_collisions, n_hyperplanes, n_layouts, seed
    )


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _scale_by_max_abs(vector_col: str) -> Column:
    """Cast the vector to double precision and scale it to a maximum absolute value of 1."""
    values = col(vector_col).cast("array<double>")
    max_abs = greatest(array_max(values), -array_min(values))
    return zip_with(
        values, array_repeat(max_abs, size(values)), lambda x, scale: x / scale
    )


def _quantize(vector_col: str) -> Column:
    return transform(
        _scale_by_max_abs(vector_col), lambda x: rint(x * INT16_MAX).cast("short")
    )


def _quantization_error_angles(vectors: np.ndarray) -> np.ndarray:
    """Bound each unit vector's angular error from `_quantize`, at half a step per component."""
    step_sizes = np.abs(vectors).max(axis=1) / INT16_MAX
    return np.arcsin(step_sizes / 2 * sqrt(vectors.shape[1]))


def _project(vectors: np.ndarray, n_projections: int, *seed: int) -> np.ndarray:
    return vectors @ np.random.default_rng(seed).standard_normal(
        (vectors.shape[1], n_projections)
    )


def _assign_cells(vector_col: str, params: Calibration) -> Column:
    """Hash each vector to one cell per layout."""

    @arrow_udf("array<long>")
    def hash_to_cells(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        cells = np.empty((len(vectors), params.layouts), np.int64)
        for length in np.unique(lengths):
            unit_vectors = _l2_normalize(vectors.filter(lengths == length))
            signs = (
                _project(unit_vectors, params.layouts * params.cuts, params.seed, 0) > 0
            )
            bits = signs.reshape(len(unit_vectors), params.layouts, params.cuts)
            cells[lengths == length] = bits @ (1 << np.arange(params.cuts))
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * params.layouts, cells.ravel()
        )

    return hash_to_cells(vector_col)


def _find_candidate_pairs(
    vectors: np.ndarray, n_queries: int, candidate_start: int, params: Calibration
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, later vector) index pairs that collide in enough projections."""
    rank_windows = []
    for values in _project(vectors, NUM_PROJECTIONS, params.seed, 1).T:
        sorted_values = np.sort(values)
        ranks = np.searchsorted(sorted_values, values)
        starts = np.searchsorted(sorted_values, values - params.half_window)
        widths = (
            np.searchsorted(sorted_values, values + params.half_window, "right")
            - starts
        )
        rank_windows.append(
            np.array([ranks, starts, widths], np.min_scalar_type(2 * len(vectors)))
        )
    for left_offset in range(0, n_queries, QUERY_BLOCK_SIZE):
        block = slice(left_offset, min(left_offset + QUERY_BLOCK_SIZE, n_queries))
        right_offset = max(left_offset, candidate_start)
        counts = np.zeros(
            (block.stop - left_offset, len(vectors) - right_offset), np.uint8
        )
        for ranks, starts, widths in rank_windows:
            # Subtraction is unsigned, so a rank below the window wraps and exceeds its width.
            counts += (
                ranks[right_offset:] - starts[block, None] < widths[block, None]
            ).view(np.uint8)
        left, right = np.divmod(
            np.flatnonzero(counts >= params.min_collisions), counts.shape[1]
        )
        upper_triangle = left + left_offset < right + right_offset
        yield left[upper_triangle] + left_offset, right[upper_triangle] + right_offset


def _pair_angles(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    left_unique, left_inverse = np.unique(left, return_inverse=True)
    right_unique, right_inverse = np.unique(right, return_inverse=True)
    return np.arccos(
        (vectors[left_unique] @ vectors[right_unique].T)[
            left_inverse, right_inverse
        ].clip(-1, 1)
    )


def _link_tile(tile: pa.Table, params: Calibration) -> pa.Table:
    """Count each row's links within one partition of a cell, or between two partitions.

    A pair is counted only in the first layout where it shares a cell, so counts can be summed.
    Pairs within the quantization error of the threshold are emitted unresolved, with a null
    `n_links`.
    """
    tile = tile.sort_by([("part", "ascending"), ("node", "ascending")])
    layout, low_part, high_part = (
        tile[name][0].as_py() for name in ("layout", "low_part", "high_part")
    )
    vectors = _l2_normalize(tile["vector"])
    parts = tile["part"].to_numpy()
    copies = tile["copies"].to_numpy()
    earlier_cells = (
        pc.list_flatten(tile["earlier"]).to_numpy().reshape(len(vectors), layout)
    )
    union_find = UnionFind(len(vectors))
    n_links = np.zeros(len(vectors), np.int64)
    nodes = tile["node"]
    error_bounds = _quantization_error_angles(vectors)
    borderline_tables = []
    for left, right in _find_candidate_pairs(
        vectors, (parts == low_part).sum(), (parts < high_part).sum(), params
    ):
        for cells in earlier_cells.T:
            is_new_pair = cells[left] != cells[right]
            left = left[is_new_pair]
            right = right[is_new_pair]
        margins = acos(params.threshold) - _pair_angles(vectors, left, right)
        is_borderline = np.abs(margins) <= error_bounds[left] + error_bounds[right]
        pairs = {
            "node": nodes.take(left[is_borderline]),
            "root": nodes.take(right[is_borderline]),
        }
        borderline_tables.append(pa.table(pairs))
        is_match = (margins > 0) & ~is_borderline
        left, right = left[is_match], right[is_match]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        union_find.join(left, right)
    links = pa.table(
        {"node": nodes, "root": nodes.take(union_find.roots), "n_links": n_links}
    )
    tables = [links.filter(n_links > 0), *borderline_tables]
    return pa.concat_tables(tables, promote_options="default").combine_chunks()


def _resolve_borderline_pairs(
    links: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Recheck borderline pairs at full precision, linking matches and dropping the rest."""

    def dot(left_col: str, right_col: str) -> Column:
        products = zip_with(
            _scale_by_max_abs(left_col),
            _scale_by_max_abs(right_col),
            lambda x, y: x * y,
        )
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    pairs = links.filter("n_links IS NULL")
    endpoints = materialize(
        pairs.selectExpr("explode(array(node, root)) AS node").distinct()
    )
    full_vectors = materialize(
        skew_join(
            nodes.select("node", "vector", "copies"), endpoints, "node", "left_semi"
        )
    )
    for key in ("node", "root"):
        pairs = skew_join(
            pairs,
            full_vectors.toDF(key, f"{key}_vector", f"{key}_copies"),
            key,
            "inner",
        )
    norms = F.sqrt(
        dot("node_vector", "node_vector") * dot("root_vector", "root_vector")
    )
    matches = pairs.filter(dot("node_vector", "root_vector") / norms >= threshold)
    verified_links = matches.selectExpr(
        "stack(2, node, root, root_copies, root, root, node_copies)"
    )
    return links.filter("n_links IS NOT NULL").union(materialize(verified_links))


def _assign_tiles(nodes: DataFrame, partition_size: int) -> DataFrame:
    """Return one row per vector and tile.

    Oversized cells are split into partitions, and each pair of partitions forms a tile.
    """
    quantized = nodes.withColumn("vector", _quantize("vector"))
    assignments = quantized.select(
        "*", posexplode("cells").alias("layout", "side")
    ).select(
        "node",
        "vector",
        "copies",
        "layout",
        struct("layout", "side", "dimensions").alias("cell"),
        F.slice("cells", 1, col("layout")).alias("earlier"),
    )
    partition_counts = assignments.groupBy("cell").agg(
        F.ceil(count("*") / partition_size).alias("parts")
    )
    assignments = skew_join(
        assignments, materialize(partition_counts.filter("parts > 1")), "cell"
    ).fillna({"parts": 1})
    replicated = assignments.selectExpr(
        "*",
        "pmod(xxhash64(node), parts) AS part",
        "explode(sequence(0, parts - 1)) AS other",
    )
    return replicated.withColumns(
        {"low_part": least("part", "other"), "high_part": greatest("part", "other")}
    ).drop("parts", "other")


def _vector_hash(vector_col: str) -> Column:
    """Return a 128-bit hash of the vector, or null if the vector cannot be normalized."""
    is_finite = forall(vector_col, lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists(vector_col, lambda value: value != 0)
    hashes = (lpad(F.hex(xxhash64(lit(salt), vector_col)), 16, "0") for salt in (1, 2))
    return when(is_valid, unhex(concat(*hashes)))


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    cell_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity.

    Returns `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row. `n_links` is
    the number of other rows directly linked to it, `component_id` is the minimum `vec_id` in its
    connected component, and `kept` is true for the row with that ID.

    Pairs below `threshold` are never linked. Pairs exactly at the threshold are found with
    probability `recall`, and more similar pairs with higher probability.

    Vectors that are null, empty or zero, or contain null or non-finite values, are never linked,
    nor are vectors of different lengths. Duplicate rows link to each other. Rows with a null ID
    can be linked but are never kept. Other columns are ignored.
    """
    params = calibrate(threshold, recall, embeddings.count() / cell_size, seed)
    hashed = embeddings.select(
        "vec_id", "embedding", _vector_hash("embedding").alias("node")
    )
    deduplicated = (
        hashed.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            first("embedding").alias("vector"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )
    nodes = materialize(
        deduplicated.withColumns(
            {"cells": _assign_cells("vector", params), "dimensions": size("vector")}
        )
    )
    tiles = _assign_tiles(nodes, 2 * cell_size).groupBy("cell", "low_part", "high_part")

    def find_links(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, params)

    links = materialize(
        tiles.applyInArrow(find_links, "node binary, root binary, n_links long")
    )
    links = _resolve_borderline_pairs(links, nodes, threshold)
    components = with_component_ids(
        nodes.select("node", "first_id", "copies"), links.select("node", "root")
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labeled = skew_join(
        hashed.drop("embedding"), components.join(degrees, "node", "left"), "node"
    )
    return labeled.selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    ).withColumn("kept", expr("coalesce(vec_id = component_id, false)"))
