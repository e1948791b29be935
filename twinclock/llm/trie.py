"""Build a trie of conversations to find shared prefixes and the savings from deduplicating them.

Each node represents a prefix of turns and is identified by a 128-bit cumulative hash of those
turns, so all node IDs can be computed in one pass and merged with a single aggregation.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.llm.centroids import MAX_TASK_NODES, subtree_sums
from twinclock.llm.expressions import null_to_empty
from twinclock.llm.frames import (
    map_rows,
    materialize_with_broadcast_hint,
    materialize,
    materialize_result,
)
from twinclock.operators.ordered import (
    build_ordered_groups,
    row_position,
    running_aggregate,
    total,
)

_HASH_HALVES = ("high", "low")
# IDs of the conversations that end at a node are serialized in chunks of this size.
_PIECE_IDS = 4096


def _hash_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Replace each turn's text with its digest and length, and add a root row per conversation."""
    conv_id = F.col("conv_id").cast("long")
    text = null_to_empty("text")
    hashed_turns = materialize(
        turns.where(conv_id.isNotNull()).select(
            conv_id,
            F.lit(True).alias("is_turn"),
            "turn",
            null_to_empty("role").alias("role"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.length(text).cast("long").alias("chars"),
        )
    )
    conv_ids = hashed_turns.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select(conv_id).dropna())
    root_rows = conv_ids.distinct().withColumn("chars", F.lit(0))
    return hashed_turns.unionByName(root_rows, allowMissingColumns=True)


def _name(*hash_halves: Column) -> Column:
    return F.concat(*[F.lpad(F.hex(half), 16, "0") for half in hash_halves])


def _build_paths(turns: DataFrame) -> DataFrame:
    """Return the ``node``, ``parent`` and remaining turns (``left``) per conversation and depth."""
    sort_cols = ["is_turn", "turn", "role", "digest"]
    turn_hashes = {
        f"own_{half}": F.xxhash64(F.lit(half), "depth", "role", "digest")
        for half in _HASH_HALVES
    }
    hashed = (
        build_ordered_groups(turns, ["conv_id"], sort_cols)
        .scan(depth=row_position(), rows=total(F.lit(1)))
        .with_columns(depth=F.col("depth") - 1, left=F.col("rows") - F.col("depth"))
        .then_by("depth")
        .with_columns(**turn_hashes)
        .scan(
            **{
                half: running_aggregate(F.bit_xor, F.col(f"own_{half}"))
                for half in _HASH_HALVES
            }
        )
    )
    parent_halves = [
        F.col(half).bitwiseXOR(F.col(f"own_{half}")) for half in _HASH_HALVES
    ]
    return hashed.rows.select(
        "conv_id",
        "depth",
        _name(*map(F.col, _HASH_HALVES)).alias("node"),
        F.when(F.col("depth") > 0, _name(*parent_halves)).alias("parent"),
        "chars",
        "left",
    )


def _aggregate_nodes(paths: DataFrame) -> DataFrame:
    """Aggregate paths to one row per node. ``load`` is the sum of ``n_convs`` over its subtree."""
    return paths.groupBy("node", "parent", "depth", "chars").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.sum(F.col("left") + 1).alias("load"),
    )


def _with_parent_and_child_count(nodes: DataFrame, task_nodes: int) -> DataFrame:
    """Add ``n_children`` and ``parent_conv_id``, joining hot parent keys separately to avoid skew."""
    child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    nodes = materialize(
        nodes.join(child_counts, "node", "left").fillna(0, "n_children")
    )
    parents = nodes.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    hot_parents = materialize_with_broadcast_hint(
        parents.where(F.col("n_children") > task_nodes)
    )
    other_nodes = nodes.join(hot_parents, "parent", "left_anti")
    other_nodes = other_nodes.join(
        parents.where(F.col("n_children") > 0), "parent", "left"
    )
    return nodes.join(hot_parents, "parent").unionByName(other_nodes)


def _hash_terminal_conv_ids(paths: DataFrame) -> DataFrame:
    """Hash the sorted IDs of the conversations that end at each terminal node.

    SHA-256 must consume its input in order. IDs are sorted and serialized in parallel, then a
    single task streams each node's chunks through the hash, holding one chunk at a time.
    """

    def serialize_ids(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, node_rows in groupby(rows, itemgetter(0)):
            while ids := [conv_id for _, conv_id in islice(node_rows, _PIECE_IDS)]:
                yield node, ids[0], ",".join(map(str, ids)).encode()

    def hash_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, node_rows in groupby(rows, itemgetter(0)):
            hasher = sha256(next(node_rows)[-1])
            for *_, chunk in node_rows:
                hasher.update(b"," + chunk)
            yield node, hasher.hexdigest()

    terminals = paths.where(F.col("left") == 0).select("node", "conv_id")
    terminals = terminals.repartitionByRange(*terminals.columns).sortWithinPartitions(
        *terminals.columns
    )
    chunks = map_rows(
        terminals, serialize_ids, "node string, first long, piece binary"
    ).repartition("node")
    sorted_chunks = chunks.sortWithinPartitions("node", "first")
    return map_rows(sorted_chunks, hash_chunks, "node string, ends_sha256 string")


def _build_trie_nodes(
    turns: DataFrame, conversations: DataFrame | None, task_nodes: int
) -> DataFrame:
    paths = materialize(_build_paths(_hash_turns(turns, conversations)))
    nodes = materialize(
        _with_parent_and_child_count(materialize(_aggregate_nodes(paths)), task_nodes)
    )
    node_metrics = {
        "n_leaves": (F.col("n_children") == 0).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("chars"),
    }
    forest, forest_paths = (
        df.withColumnRenamed("conv_id", "line")
        for df in (nodes.withColumns(node_metrics), paths)
    )
    node_stats = nodes.join(
        subtree_sums(forest, forest_paths, list(node_metrics), task_nodes), "node"
    )
    return node_stats.join(_hash_terminal_conv_ids(paths), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        *node_metrics,
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
        "node",
        "parent",
    )


def build_conversation_paths(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Map each ``conv_id`` and ``depth`` to the corresponding ``node`` from ``build_trie``."""
    return _build_paths(_hash_turns(turns, conversations)).select(
        "conv_id", "depth", "node"
    )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    task_nodes: int = MAX_TASK_NODES,
) -> DataFrame:
    """Build one row per distinct prefix from ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    A node at ``depth`` d is a sequence of d (role, text) pairs, and its members are the
    conversations with that prefix. The root has depth 0. Each node has these columns:

    * ``conv_id`` and ``parent_conv_id``: the minimum member ID of the node and of its parent (null
      for the root);
    * ``n_convs``, ``n_children`` and ``n_leaves``: counts of members, children and subtree leaves;
    * ``saved_tokens``: code points saved in the subtree by storing each shared turn only once;
    * ``ends_sha256``: the digest of the ascending, comma-separated IDs of conversations ending here;
    * ``node`` and ``parent``: IDs derived only from the turns, so they are stable across datasets.

    A null role or text is treated as empty, and texts of any length are compared in full by digest.
    Null turn numbers sort first, and ties are broken by role, then digest. Duplicate rows count as
    separate turns. Rows with a null ID are dropped, extra columns are ignored, and empty input
    produces no nodes.

    Args:
        conversations: additional ``conv_id`` values. Those without turns end at the root.
        task_nodes: maximum number of trie nodes per task. Does not affect the result.
    """
    return materialize_result(_build_trie_nodes, turns, conversations, task_nodes)
