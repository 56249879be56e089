"""Cluster similar pairs into duplicate groups without materializing every pair in a group."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from cartlake.operators.components import connected_components
from cartlake.operators.joins import skew_join


class UnionFind:
    """Disjoint sets over one task's rows, so the task emits one link per row, not per pair."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all non-root rows and their corresponding roots."""
        non_roots = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return non_roots, self.roots[non_roots]


def with_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_id` in the connected component of each `node`."""
    labeled = skew_join(nodes, connected_components(links), "node")
    labeled = labeled.withColumn("component", coalesce("component", "node"))
    component_ids = labeled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_join(labeled, component_ids, "component").drop("component")
