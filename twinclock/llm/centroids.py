"""Compute subtree sums over a forest using centroid decomposition.

Removing a component's *centroid* leaves subcomponents of at most half its weight. The centroid's
subtree is summed once, and that total is added to each node on the path from the centroid to the
component's root. The subcomponents are then processed recursively. Each node thus contributes to
each ancestor exactly once, through the first centroid chosen between them. The number of iterations
is logarithmic in the tree's weight, regardless of its depth or skew.

Components are split with joins and aggregations until they fit in a single task. Each task then
finishes the same recursion locally.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import add, itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinclock.llm.frames import map_rows, materialize_with_broadcast_hint, materialize
from twinclock.operators.joins import union_all

MAX_TASK_NODES = 1024


def sum_component_subtrees(
    top: Hashable,
    parents: Mapping,
    subtree_weights: dict,
    values: Mapping[Hashable, Sequence[int]],
) -> dict[Hashable, list[int]]:
    """Return the subtree sums of one component. Mutates ``subtree_weights`` in place."""
    children = defaultdict(set)
    for node, parent in parents.items():
        children[parent].add(node)
    sums = {node: [0] * len(node_values) for node, node_values in values.items()}
    roots = [top]
    while roots:
        path = [roots.pop()]
        total_weight = subtree_weights[path[0]]
        for node in path:
            path += [
                child
                for child in children[node]
                if 2 * subtree_weights[child] > total_weight
            ]
        centroid = path[-1]
        subtree = [centroid]
        for node in subtree:
            subtree += children[node]
        total = list(map(sum, zip(*[values[node] for node in subtree])))
        for node in path:
            sums[node] = list(map(add, sums[node], total))
            subtree_weights[node] -= subtree_weights[centroid]
        roots += children[centroid]
        if len(path) > 1:
            children[path[-2]].remove(centroid)
            roots.append(path[0])
    return sums


def _find_centroids(nodes: DataFrame, task_nodes: int) -> DataFrame:
    """For each large component, find the deepest node whose subtree has over half the weight."""
    components = nodes.groupBy("top").agg(
        F.count("*").alias("nodes"), F.max("load").alias("whole")
    )
    large_components = materialize_with_broadcast_hint(
        components.where(F.col("nodes") > task_nodes)
    )
    heavy_nodes = nodes.join(large_components, "top").where(
        2 * F.col("load") > F.col("whole")
    )
    deepest = F.max(F.struct("depth", "node", "line", "load"))
    return materialize_with_broadcast_hint(
        heavy_nodes.groupBy("top").agg(deepest.alias("at"))
    )


def _split(
    nodes: DataFrame, centroids: DataFrame, lines: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Split each large component by detaching its centroid, and return the updated nodes."""
    centroid = F.col("at")
    node = F.col("node")
    depth = F.col("depth")
    ancestors = lines.join(
        centroids, (F.col("line") == centroid["line"]) & (depth <= centroid["depth"])
    )
    paths = materialize_with_broadcast_hint(
        ancestors.select("top", "node", F.lit(True).alias("on_path"))
    )
    children = lines.join(centroids, F.col("parent") == centroid["node"])
    branches = children.select("top", "line", node.alias("branch"))
    new_root = F.when(node == centroid["node"], node).when(
        depth > centroid["depth"], F.col("branch")
    )
    annotated = materialize(
        nodes.join(centroids, "top")
        .join(paths, ["top", "node"], "left")
        .join(branches, ["top", "line"], "left")
        .select(
            *nodes.columns,
            "on_path",
            new_root.alias("piece"),
            centroid["load"].alias("lost"),
        )
    )
    subtrees = annotated.where(F.col("piece").isNotNull()).groupBy("top")
    totals = materialize_with_broadcast_hint(
        subtrees.agg(
            F.struct(*[F.sum(name).alias(name) for name in values]).alias("total")
        )
    )
    on_path = F.col("on_path")
    is_centroid = F.col("on_path") & F.col("piece").isNotNull()
    updates = {
        "top": F.coalesce("piece", "top"),
        "load": F.col("load") - F.when(on_path, F.col("lost")).otherwise(0),
    }
    for name in values:
        increment = F.when(on_path, F.col("total")[name]).otherwise(0)
        updates[f"gained_{name}"] = F.col(f"gained_{name}") + increment
        updates[name] = F.when(is_centroid, 0).otherwise(F.col(name))
    return materialize(
        annotated.join(totals, "top").withColumns(updates).select(nodes.columns)
    )


def _sum_small_components(nodes: DataFrame, values: Sequence[str]) -> DataFrame:
    def decompose(rows: Iterator[tuple]) -> Iterator[tuple]:
        for root, component in groupby(rows, itemgetter(0)):
            _, ids, *columns, partial_sums = zip(*component)
            sums = sum_component_subtrees(
                root, *[dict(zip(ids, column)) for column in columns]
            )
            for node, partial_sum in zip(ids, partial_sums):
                yield node, *map(add, sums[node], partial_sum)

    value_array = F.array(*values)
    partial_sum_array = F.array(*[f"gained_{name}" for name in values])
    components = nodes.select(
        "top", "node", "parent", "load", value_array, partial_sum_array
    ).repartition("top")
    schema_fields = [f"node {nodes.schema['node'].dataType.simpleString()}"]
    schema_fields += [f"{name} long" for name in values]
    return map_rows(
        components.sortWithinPartitions("top"), decompose, ", ".join(schema_fields)
    )


def subtree_sums(
    nodes: DataFrame,
    lines: DataFrame,
    values: Sequence[str],
    task_nodes: int = MAX_TASK_NODES,
) -> DataFrame:
    """Sum the integer ``values`` columns over the subtree of each ``node``, including itself.

    Args:
        nodes: one row per ``node``, with its ``parent``, ``depth``, non-null values, a ``line``
            passing through it, and its ``load`` (the subtree sum of arbitrary positive weights).
        lines: paths starting at a root, with columns ``line``, ``depth``, ``node`` and ``parent``.
            Used to look up a node's ancestors in a single join.
        task_nodes: maximum component size processed by one task. Does not affect the result.
    """
    if task_nodes < 1:
        raise ValueError("a task must take at least one node")
    partial_sums = [F.lit(0).cast("long").alias(f"gained_{name}") for name in values]
    nodes = nodes.select(
        "node", "parent", "depth", "line", "load", *values, *partial_sums
    )
    roots = lines.where("depth = 0").select("line", F.col("node").alias("top"))
    nodes = materialize(nodes.join(roots, "line"))
    small_components = []
    while not (centroids := _find_centroids(nodes, task_nodes)).isEmpty():
        small_components.append(nodes.join(centroids, "top", "left_anti"))
        nodes = _split(nodes, centroids, lines, values)
    return _sum_small_components(union_all([nodes, *small_components]), values)
