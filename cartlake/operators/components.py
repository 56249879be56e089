"""Connected components by alternating large-star and small-star contractions.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in path length, the edge count never grows, and no step collects all
of a node's neighbours in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cartlake.operators.joins import skew_join
from cartlake.storage.scratch import materialize, create_scratch_folder


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_join(edges, min_neighbours, "low")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _min_neighbours(edges), "high", "inner")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    node_status = endpoints.groupBy("node").agg(
        expr("any(points) AND count(1) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with its `component`: the minimum reachable node.

    The minimum node of each component is omitted from the result.
    """
    spark = edges.sparkSession
    pairs = edges.toDF("a", "b").filter("a <> b")
    folder = create_scratch_folder(spark, "links")
    current_edges = materialize(
        pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct(),
        folder,
    )
    while not _has_converged(current_edges):
        previous_folder = folder
        folder = create_scratch_folder(spark, "links")
        current_edges = materialize(_small_star(_large_star(current_edges)), folder)
        previous_folder.remove()
    return current_edges.toDF("node", "component")
