"""Near-duplicate detection with SimHash fingerprints and exact vantage-point tree search.

Fingerprints are deduplicated first, so any number of exact copies becomes a single point. Each
routing tree assigns a point to its home shard and replicates it to the shards that overlap its
search radius. Each shard then builds a local tree over its home points and streams the replicas
through it as queries.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    isnull,
    lit,
    lower,
    lpad,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from cartlake.llm.batches import split_into_chunks, map_texts, iter_sorted_groups
from cartlake.llm.linking import UnionFind, with_component_ids
from cartlake.llm.vantage_tree import VantageTree, BitSubspace, split_into_subspaces
from cartlake.operators.joins import skew_join
from cartlake.storage.scratch import materialize

HASH_SEED = 42
WHITE_SPACE = re.compile(r"[\x20\x09-\x0D]")

# Routing trees are built from a sample, which affects shard balance but never the result.
SAMPLE_PER_SHARD = 32
MAX_SAMPLE = 1 << 20

LEAF_SIZE = 256
MAX_COMPARISONS = 1 << 20


def _simhash(text: str, shingle_words: int) -> int:
    bit_counts, shingle_count, words = np.zeros(64, np.int64), 0, []
    for chunk in split_into_chunks(text, WHITE_SPACE):
        words = (
            words[max(0, len(words) - shingle_words + 1) :]
            + chunk.encode().lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(hashes)
    if words and not shingle_count:
        digest = xxh64_intdigest(b" ".join(words), HASH_SEED).to_bytes(8)
    else:
        digest = np.packbits(2 * bit_counts > shingle_count).tobytes()
    return int.from_bytes(digest, signed=True)


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Only ASCII
    letters are lowercased. A text with fewer than `shingle_words` words is a single shingle.
    Null texts and texts without words have the fingerprint 0.
    """
    return map_texts(text, "long", partial(_simhash, shingle_words=shingle_words))


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _build_routing_trees(
    nodes: DataFrame, views: list[BitSubspace], shard_size: int
) -> list[VantageTree]:
    node_count = max(nodes.count(), 1)
    sample_size = min(ceil(SAMPLE_PER_SHARD * node_count / shard_size), MAX_SAMPLE)
    sampled_nodes = nodes.filter(pmod(xxhash64("node"), lit(node_count)) < sample_size)
    sample = np.sort(_to_uint64(sampled_nodes.select("node").toArrow()["node"]))
    return [VantageTree(sample, subspace.mask, SAMPLE_PER_SHARD) for subspace in views]


def _route_to_shards(
    batches: Iterator[pa.RecordBatch], tops: list[VantageTree], views: list[BitSubspace]
) -> Iterator[pa.RecordBatch]:
    """Route each point to its home shard and to higher-numbered shards within the search radius.

    Skipping lower-numbered shards ensures that a pair is compared in at most one shard per tree.
    """
    for batch in filter(len, batches):
        points = _to_uint64(batch["node"])
        for tree_index, (tree, subspace) in enumerate(zip(tops, views, strict=True)):
            home_leaves = np.empty(len(points), np.int64)
            for leaf, point_ids in tree.visits(points, 0):
                home_leaves[point_ids] = leaf
            leaves, query_ids = zip(*tree.visits(points, subspace.reach), strict=True)
            leaves = np.repeat(leaves, list(map(len, query_ids)))
            rows = np.concatenate(query_ids)
            routed = {
                "shard": leaves * len(views) + tree_index,
                "visits": leaves != home_leaves[rows],
                "node": points[rows].view(np.int64),
            }
            yield pa.record_batch(routed).filter(leaves >= home_leaves[rows])


def _link_neighbors(
    tree: VantageTree,
    home_points: np.ndarray,
    queries: np.ndarray,
    radius: int,
    max_distance: int,
) -> pa.RecordBatch:
    union_find = UnionFind(len(home_points) + len(queries))
    for leaf, query_ids in tree.visits(queries, radius):
        point_ids = tree.leaves[leaf]
        for block in np.array_split(
            query_ids, ceil(len(query_ids) * len(point_ids) / MAX_COMPARISONS)
        ):
            distances = np.bitwise_count(queries[block, None] ^ home_points[point_ids])
            rows, columns = np.divmod(
                np.flatnonzero(distances <= max_distance), len(point_ids)
            )
            union_find.join(len(home_points) + block[rows], point_ids[columns])
    points = np.concatenate([home_points, queries]).view(np.int64)
    nodes, roots = (points[rows] for rows in union_find.links())
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _search_shards(
    batches: Iterator[pa.RecordBatch], views: list[BitSubspace], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Search each shard, buffering its home points (sorted first) and streaming the replicas."""
    for shard, shard_batches in iter_sorted_groups(batches, "shard"):
        subspace, buffered = views[shard % len(views)], []
        for batch in shard_batches:
            buffered.append(batch)
            if batch["visits"][-1].as_py():
                break
        head = pa.Table.from_batches(buffered)
        home_points = _to_uint64(head["node"])[~head["visits"].to_numpy()]
        if len(home_points):
            tree = VantageTree(home_points, subspace.mask, LEAF_SIZE)
            for batch in chain([head], shard_batches):
                yield _link_neighbors(
                    tree,
                    home_points,
                    _to_uint64(batch["node"]),
                    subspace.reach,
                    max_distance,
                )


def link_fingerprints(
    nodes: DataFrame,
    max_distance: int = 4,
    num_trees: int = 3,
    shard_size: int = 20_000,
) -> DataFrame:
    """Return (`node`, `root`) edges between distinct fingerprints.

    The edges give the same connected components as linking every pair within `max_distance`.
    `num_trees` and `shard_size` affect only performance. A single tree indexes all 64 bits.
    """
    subspaces = split_into_subspaces(max_distance, num_trees)
    route = partial(
        _route_to_shards,
        tops=_build_routing_trees(nodes, subspaces, shard_size),
        views=subspaces,
    )
    routed = nodes.select("node").mapInArrow(
        route, "shard long, visits boolean, node long"
    )
    shards = routed.repartition("shard").sortWithinPartitions("shard", "visits", "node")
    search = partial(_search_shards, views=subspaces, max_distance=max_distance)
    return shards.mapInArrow(search, "node long, root long")


def _group_fingerprints(
    fingerprints: DataFrame, id_column: str, max_distance: int
) -> DataFrame:
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min(id_column).alias("first_id"))
    )
    return with_component_ids(nodes, link_fingerprints(nodes, max_distance))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the `doc_id`, hex `fingerprint` and `component_id` of each input row.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. The component id
    is the smallest `doc_id` in the connected component. Null texts and texts without words are
    linked like any others, and duplicate rows are preserved. Rows with a null id are linked too,
    but never supply the component id. Other columns are ignored.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("node"))
    )
    labelled = skew_join(
        fingerprints, _group_fingerprints(fingerprints, "doc_id", max_distance), "node"
    )
    hex_fingerprint = lower(lpad(F.hex("node"), 16, "0"))
    return labelled.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate to one row per group from `near_duplicate_groups`, preserving all columns.

    Keeps the row with the smallest `doc_id`, nulls last. Ties are broken by a hash of the other
    columns, and identical rows are reduced to one.
    """
    metadata_json = to_json(struct("*").dropFields("text"))
    row_key = struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64("text", metadata_json).alias("digest"),
    ).alias("identity")
    fingerprints = materialize(
        docs.select(row_key, fingerprint("text", shingle_words).alias("node"))
    )
    canonical = _group_fingerprints(fingerprints, "identity", max_distance).filter(
        "first_id = component_id"
    )
    key_counts = fingerprints.groupBy("identity").agg(count("*").alias("copies"))
    canonical_keys = materialize(
        key_counts.join(canonical.selectExpr("first_id AS identity"), "identity")
    )
    keyed_docs = docs.select(row_key, struct("*").alias("row"))
    unique_docs, duplicate_docs = (
        skew_join(keyed_docs, canonical_keys.filter(condition), "identity", "left_semi")
        for condition in ("copies = 1", "copies > 1")
    )
    return unique_docs.union(duplicate_docs.dropDuplicates(["identity"])).select(
        "row.*"
    )
