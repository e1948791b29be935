"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. Each step is an
aggregation and a join, so no task needs all the neighbours of a high-degree node.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.llm.frames import materialize


def _explode_edges(*pairs: tuple[str, str]) -> Column:
    edges = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("root"))
        for src, dst in pairs
    ]
    return F.inline(F.array(*edges))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.join(
        materialize(edges.groupBy("node").agg(F.min("root").alias("least"))), "node"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(
        edges.select(_explode_edges(("node", "root"), ("root", "node")))
    )
    return neighbours.where(F.col("root") > F.col("node")).select(
        F.col("root").alias("node"), F.least("node", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_edges = _with_min_neighbour(edges).select(
        _explode_edges(("node", "least"), ("root", "least"))
    )
    return new_edges.where(F.col("node") != F.col("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("n")
    )
    return degrees.where("is_leaf = 1 AND n > 1").count() == 0


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its connected component.

    ``node_pairs`` must not contain self-loops. The roots themselves have no output row.
    """
    endpoint_cols = node_pairs.columns
    edges = materialize(
        node_pairs.select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("root"),
        )
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges
