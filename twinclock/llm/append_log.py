"""Forests of binary Merkle trees, stored as append-only logs of their nodes in postorder.

When leaves are processed in order, each node is completed right after its children, so appending
nodes on completion yields a postorder. The nodes before leaf e form one perfect subtree per set
bit of e, for a total of 2e - popcount(e) nodes. The level-k node ending at that leaf is stored
k positions after it. This also holds on the incomplete right edge, where a node with no sibling
is hashed alone. Every position can therefore be computed, so the log needs no pointers or index.

Leaves are split into aligned, power-of-two blocks. Each block is an independent subtree, so blocks
are built in parallel, each producing one *run* of nodes. The subtree roots of one *tier* are the
leaves of the next.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.llm.frames import map_rows, materialize
from twinclock.operators.joins import union_all

# One row per block: the nodes of its subtree and their positions in the tree's log.
RUN_SCHEMA = (
    "tree long, size long, block long, inputs int, height int, is_top boolean,"
    " positions array<long>, digests array<string>"
)
# Sibling digests from leaf to root. Both fields are null for a node with no sibling.
PROOF_PATH_TYPE = "array<struct<left string, right string>>"


def combine_digests(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def iter_postorder_nodes(
    digests: Sequence[str], height: int
) -> Iterator[tuple[int, int, str]]:
    """Yield (level, last leaf index, digest) for each node built from the leaves, in postorder."""
    stack = []
    for leaf_index, digest in enumerate(digests):
        yield 0, leaf_index, digest
        for level in range(height):
            if leaf_index >> level & 1:
                digest = combine_digests(stack.pop(), digest)
            elif leaf_index == len(digests) - 1:
                digest = combine_digests(digest)
            else:
                break
            yield level + 1, leaf_index, digest
        stack.append(digest)


def _runs(nodes: DataFrame, base: int, block_bits: int) -> DataFrame:
    """Build one tier of subtrees from the nodes at level ``base``, with one run per block."""

    def build_subtrees(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (tree, size, block), block_rows in groupby(rows, itemgetter(0, 1, 2)):
            inputs = [row[-1] for row in block_rows]
            remaining_levels = (size - 1).bit_length() - base
            height = min(remaining_levels, block_bits)
            positions = []
            digests = []
            for level, last_input, digest in iter_postorder_nodes(inputs, height):
                leaf = min((block << block_bits) + last_input + 1 << base, size) - 1
                # Above the first tier, a block's input nodes are already in the log.
                is_new = level or not base
                positions.append(
                    2 * leaf - leaf.bit_count() + base + level if is_new else None
                )
                digests.append(digest)
            yield tree, size, block, len(
                inputs
            ), height, height == remaining_levels, positions, digests

    block = F.shiftright("index", block_bits).alias("block")
    blocks = nodes.select("tree", "size", block, "index", "digest").repartition(
        "tree", "block"
    )
    return map_rows(
        blocks.sortWithinPartitions("tree", "index"), build_subtrees, RUN_SCHEMA
    )


def _proof_path_in_run(index: Column, block_bits: int) -> Column:
    """Return the proof path of an input node within its block.

    A run is also in postorder, so the log's position formula locates the siblings.
    """
    num_inputs, steps = F.col("inputs"), []
    for level in range(block_bits):
        sibling = F.shiftright(index, level).bitwiseXOR(1)
        last_input = F.least((sibling + 1) * 2**level, num_inputs) - 1
        position = 2 * last_input - F.bit_count(last_input) + level
        digest = F.when(sibling * 2**level < num_inputs, F.col("digests")[position])
        left, right = (F.when(sibling % 2 == side, digest) for side in (0, 1))
        steps.append(F.struct(left.alias("left"), right.alias("right")))
    return F.slice(F.array(*steps), 1, F.col("height"))


@dataclass(frozen=True)
class MerkleForest:
    """Merkle tree logs, stored as one DataFrame of ``RUN_SCHEMA`` rows per tier."""

    tiers: Sequence[DataFrame]
    block_bits: int

    def log(self) -> DataFrame:
        """Return one row per node with its ``tree``, log ``position`` and ``digest``."""
        nodes = union_all(self.tiers).select(
            "tree", F.inline(F.arrays_zip("positions", "digests"))
        )
        return nodes.toDF("tree", "position", "digest").dropna()

    def roots(self) -> DataFrame:
        """Return each ``tree`` with its root ``digest``, the last entry in its log."""
        top_runs = union_all(self.tiers).where("is_top")
        return top_runs.select("tree", F.element_at("digests", -1).alias("digest"))

    def with_paths(self, leaves: DataFrame) -> DataFrame:
        """Add the proof ``path`` for each row's ``tree`` and ``index``, which must identify a leaf.

        The path above a block is looked up once for all its leaves. This limits skew to one block
        of distinct rows per join key, even though half of a tree's leaves share their last sibling.
        """
        runs, *upper_tiers = self.tiers
        keyed_leaves = leaves.withColumn(
            "block", F.shiftright("index", self.block_bits)
        )
        upper_path = F.array().cast(PROOF_PATH_TYPE)
        if upper_tiers:
            blocks = keyed_leaves.select(
                "tree", F.col("block").alias("index")
            ).distinct()
            block_paths = (
                MerkleForest(upper_tiers, self.block_bits)
                .with_paths(blocks)
                .toDF("tree", "block", "above")
            )
            runs = runs.join(block_paths, ["tree", "block"], "left")
            upper_path = F.coalesce("above", upper_path)
        local_path = _proof_path_in_run(
            (F.col("index") % 2**self.block_bits).cast("int"), self.block_bits
        )
        joined = keyed_leaves.join(runs, ["tree", "block"])
        return joined.select(
            *leaves.columns, F.concat(local_path, upper_path).alias("path")
        )


def _tier_base_levels(max_tree_size: int, block_bits: int) -> range:
    """Return the tree level of each tier's input nodes."""
    return range(0, max((max_tree_size - 1).bit_length(), 1), block_bits)


def _next_tier_inputs(runs: DataFrame) -> DataFrame:
    root = F.element_at("digests", -1).alias("digest")
    return runs.where("NOT is_top").select("*", F.col("block").alias("index"), root)


def build_forest(
    leaves: DataFrame, max_tree_size: int, block_bits: int
) -> MerkleForest:
    """Build a forest from leaves with a ``tree``, its ``size``, a gapless ``index`` and a ``digest``.

    Args:
        max_tree_size: leaf count of the largest tree, which determines the number of tiers.
        block_bits: log2 of the number of input nodes per block. Does not affect the resulting log.
    """
    if block_bits < 1:
        raise ValueError("a builder must take at least two nodes")
    tiers, nodes = [], leaves
    for base in _tier_base_levels(max_tree_size, block_bits):
        tiers.append(materialize(_runs(nodes, base, block_bits)))
        nodes = _next_tier_inputs(tiers[-1])
    return MerkleForest(tiers, block_bits)


def extend_forest(
    forest: MerkleForest, trees: DataFrame, leaves: DataFrame, max_tree_size: int
) -> MerkleForest:
    """Extend a forest incrementally, producing the same logs as a full ``build_forest``.

    A full subtree's position in the log does not depend on later nodes, so runs covering the
    unchanged prefix of leaves are reused and only the remaining blocks are recomputed.

    Args:
        trees: one row per ``tree`` with its ``size``, its previous tree id (``before``) and the
            number of leading leaves unchanged from that tree (``kept``).
    """
    block_bits = forest.block_bits
    tiers = []
    nodes = leaves
    for tier, base in enumerate(_tier_base_levels(max_tree_size, block_bits)):
        num_reused_blocks = F.shiftright("kept", min(base + block_bits, 63))
        nodes = nodes.join(trees.select("tree", "kept"), "tree")
        runs = _runs(
            nodes.where(F.shiftright("index", block_bits) >= num_reused_blocks),
            base,
            block_bits,
        )
        if tier < len(forest.tiers):
            previous_runs = (
                forest.tiers[tier].drop("size").withColumnRenamed("tree", "before")
            )
            reused_runs = previous_runs.join(trees, "before").where(
                F.col("block") < num_reused_blocks
            )
            is_top = F.shiftright(F.col("size") - 1, base + block_bits) == 0
            runs = runs.union(
                reused_runs.withColumn("is_top", is_top).select(runs.columns)
            )
        tiers.append(materialize(runs))
        nodes = _next_tier_inputs(tiers[-1])
    return MerkleForest(tiers, block_bits)


def compute_root_from_proof(leaf: Column, path: Column) -> Column:
    """Compute the Merkle root from a leaf digest and its proof path; null if the path is null."""
    return F.aggregate(
        path,
        leaf,
        lambda acc, step: F.sha2(
            F.concat_ws("", step["left"], acc, step["right"]), 256
        ),
    )
