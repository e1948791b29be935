"""Merkle manifests: a root digest for a dataset and a compact inclusion proof for each row.

Each group (for example, a language) has its own Merkle tree with its rows as leaves, ordered by id,
so it can be distributed and verified independently. The *subroots* of these trees, ordered by
group, are the leaves of a top-level tree that yields the *root*. Digests are lowercase hex SHA-256.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinclock.llm.append_log import (
    MerkleForest,
    build_forest,
    extend_forest,
    compute_root_from_proof,
)
from twinclock.llm.frames import (
    with_lookup_columns,
    materialize_with_broadcast_hint,
    materialize,
)
from twinclock.llm.ranks import with_rank, with_running_sum
from twinclock.operators.joins import diff_row_counts

MANIFEST_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


@dataclass(frozen=True)
class Manifest:
    """The data needed to build inclusion proofs. Ids and groups are the only row values stored.

    Attributes:
        group_by: the grouping column, with one tree per value.
        columns: the columns hashed into each leaf.
        leaves: each row's ``doc_id``, ``leaf`` digest, ``tree`` and ``index`` within that tree.
        trees: each ``tree`` with its ``group``, ``size``, ``subroot`` and position (``place``) in
            the top-level tree.
        lower: the Merkle forest holding the per-group trees.
        upper: the Merkle forest holding the top-level tree over their subroots.
        root: the root digest, or None for an empty dataset.
    """

    group_by: str
    columns: Sequence[str]
    leaves: DataFrame
    trees: DataFrame
    lower: MerkleForest
    upper: MerkleForest
    root: str | None


def leaf_digest(columns: Sequence[str] = MANIFEST_COLUMNS) -> Column:
    """Hash a row, encoding each value as ``<byte length>:<value>`` and null as ``-``."""
    string_values = [F.col(name).cast("string") for name in columns]
    length_prefixed = [
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in string_values
    ]
    return F.sha2(
        F.concat(*[F.coalesce(value, F.lit("-")) for value in length_prefixed]), 256
    )


def _hash_rows(docs: DataFrame, group_by: str, columns: Sequence[str]) -> DataFrame:
    """Return each row's ``group``, ``doc_id`` and ``digest``, which form the leaf sort key."""
    key_columns = [F.col(group_by).alias("group"), F.col("doc_id").cast("long")]
    return materialize(docs.select(*key_columns, leaf_digest(columns).alias("digest")))


def _max_tree_size(trees: DataFrame) -> int:
    return trees.agg(F.max("size")).first()[0] or 0


def _assemble_manifest(
    group_by: str,
    columns: Sequence[str],
    leaves: DataFrame,
    trees: DataFrame,
    lower: MerkleForest,
) -> Manifest:
    subroots = materialize(trees.join(lower.roots().toDF("tree", "subroot"), "tree"))
    trees, tree_count = with_rank(subroots, ["tree"], "place")
    upper_leaves = trees.select(F.lit(0), F.lit(tree_count), "place", "subroot")
    upper = build_forest(
        upper_leaves.toDF("tree", "size", "index", "digest"),
        tree_count,
        lower.block_bits,
    )
    root = upper.roots().first()
    leaves = leaves.select("doc_id", F.col("digest").alias("leaf"), "tree", "index")
    return Manifest(
        group_by, tuple(columns), leaves, trees, lower, upper, root and root["digest"]
    )


def build_manifest(
    docs: DataFrame,
    group_by: str = "lang",
    columns: Sequence[str] = MANIFEST_COLUMNS,
    block_bits: int = 7,
) -> Manifest:
    """Hash every row and build the Merkle trees, shuffling digests rather than document text.

    Nulls and empty values hash differently. Null groups and ids are valid and sort first. Every
    row becomes a leaf, including duplicates, and ties on id are broken by digest. Only ``columns``
    are hashed. An empty table has no root, so no row verifies against it. Each group, whatever its
    size, is built in distributed blocks of 2 ** ``block_bits`` leaves.
    """
    hashed = _hash_rows(docs, group_by, columns)
    ranked, _ = with_rank(hashed, hashed.columns, "rank")
    tree_aggs = F.min("rank").alias("tree"), F.count("*").alias("size")
    trees = materialize_with_broadcast_hint(ranked.groupBy("group").agg(*tree_aggs))

    def build_position_columns(tree: Column) -> dict[str, Column]:
        return {
            "tree": tree["tree"],
            "size": tree["size"],
            "index": F.col("rank") - tree["tree"],
        }

    leaves = with_lookup_columns(
        ranked, trees, {"group": F.col("group")}, build_position_columns
    )
    lower = build_forest(leaves, _max_tree_size(trees), block_bits)
    return _assemble_manifest(group_by, columns, leaves, trees, lower)


def extend_manifest(manifest: Manifest, docs: DataFrame) -> Manifest:
    """Incrementally add rows to a manifest without rereading the existing dataset.

    The result matches ``build_manifest`` on the combined rows, including its handling of nulls,
    ties and duplicates. Empty input leaves the root unchanged. New rows may have any ids, but each
    tree is re-sorted and rehashed only from its first new leaf, so appending higher ids is cheapest.
    """
    new_rows = _hash_rows(docs, manifest.group_by, manifest.columns)
    group_key = {"group": F.col("group")}
    sort_key = F.struct("doc_id", "digest")
    first_new_keys = materialize_with_broadcast_hint(
        new_rows.groupBy("group").agg(F.min(sort_key).alias("first"))
    )
    existing_trees = with_lookup_columns(
        manifest.trees,
        first_new_keys,
        group_key,
        lambda match: {"first": match["first"]},
    )
    existing_leaves = manifest.leaves.withColumnRenamed("leaf", "digest").join(
        materialize_with_broadcast_hint(existing_trees), "tree"
    )
    is_unchanged = F.col("first").isNull() | (sort_key <= F.col("first"))
    shifted_rows = existing_leaves.where(~is_unchanged).select(new_rows.columns)
    reranked_rows, _ = with_rank(new_rows.union(shifted_rows), new_rows.columns, "rank")
    unchanged_rows = existing_leaves.where(is_unchanged).select(
        *new_rows.columns, "tree", "index"
    )
    all_rows = unchanged_rows.unionByName(reranked_rows, allowMissingColumns=True)
    group_stats = all_rows.groupBy("group").agg(
        F.count("*").alias("size"),
        F.count("index").alias("kept"),
        F.max("tree").alias("before"),
        F.min("rank").alias("rank"),
    )
    trees, _ = with_running_sum(
        materialize(group_stats), ["group"], F.col("size"), "tree"
    )
    trees = materialize_with_broadcast_hint(
        trees.withColumn("tree", F.col("tree") - F.col("size"))
    )

    def build_position_columns(tree: Column) -> dict[str, Column]:
        index = F.coalesce("index", tree["kept"] + F.col("rank") - tree["rank"])
        return {"tree": tree["tree"], "size": tree["size"], "index": index}

    leaves = with_lookup_columns(all_rows, trees, group_key, build_position_columns)
    lower = extend_forest(manifest.lower, trees, leaves, _max_tree_size(trees))
    trees = trees.select("group", "tree", "size")
    return _assemble_manifest(manifest.group_by, manifest.columns, leaves, trees, lower)


def _block_fingerprints(manifest: Manifest) -> DataFrame:
    """Return each leaf block's ``tree``, ``block`` and a fingerprint (``mark``) of its leaves."""
    blocks = manifest.lower.tiers[0].join(
        materialize_with_broadcast_hint(manifest.trees.select("tree", "group")), "tree"
    )
    fingerprint = F.struct(
        "group", "block", "inputs", "height", F.element_at("digests", -1)
    )
    return blocks.select("tree", "block", fingerprint.alias("mark"))


def compare_manifests(before: Manifest, after: Manifest) -> DataFrame:
    """Return each ``doc_id`` that differs between two dataset versions, using only their manifests.

    ``change`` is ``added``, ``removed`` or ``altered``, based on the ``n_added`` and ``n_removed``
    row counts for the id, which may be null. An extra copy of a row counts as added. Subtrees with
    matching digests are skipped, so only the leaves of changed subtrees are shuffled.
    """
    if (before.group_by, *before.columns) != (after.group_by, *after.columns):
        raise ValueError("the manifests differ in their groups or columns")

    def get_changed_block_leaves(
        manifest: Manifest, blocks: DataFrame, other_blocks: DataFrame
    ) -> DataFrame:
        changed_blocks = materialize_with_broadcast_hint(
            blocks.join(other_blocks.select("mark"), "mark", "left_anti").drop("mark")
        )
        block = F.shiftright("index", manifest.lower.block_bits)
        leaves = manifest.leaves.withColumn("block", block)
        return leaves.join(changed_blocks, changed_blocks.columns, "left_semi").select(
            "doc_id", "leaf"
        )

    old_blocks = _block_fingerprints(before)
    new_blocks = _block_fingerprints(after)
    count_change = F.col("count_change")
    changes = diff_row_counts(
        get_changed_block_leaves(before, old_blocks, new_blocks),
        get_changed_block_leaves(after, new_blocks, old_blocks),
    )
    n_added, n_removed = (
        F.sum(F.greatest(delta, F.lit(0))) for delta in (count_change, -count_change)
    )
    change_type = (
        F.when(n_removed == 0, "added")
        .when(n_added == 0, "removed")
        .otherwise("altered")
    )
    return changes.groupBy("doc_id").agg(
        change_type.alias("change"),
        n_added.alias("n_added"),
        n_removed.alias("n_removed"),
    )


def with_inclusion_proofs(leaves: DataFrame, manifest: Manifest) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to any subset of ``manifest.leaves``.

    A proof lists the ``left`` or ``right`` sibling at each level, from the leaf to the root.
    """
    upper_leaves = manifest.trees.select(
        F.lit(0).alias("tree"),
        F.col("place").alias("index"),
        F.col("tree").alias("of"),
        "subroot",
    )
    upper_paths = manifest.upper.with_paths(upper_leaves).select(
        "of", "subroot", "path"
    )
    leaves_with_paths = manifest.lower.with_paths(leaves).join(
        materialize_with_broadcast_hint(upper_paths.toDF("tree", "subroot", "onward")),
        "tree",
    )
    return leaves_with_paths.select(
        *leaves.columns,
        "subroot",
        F.lit(manifest.root).cast("string").alias("root"),
        F.concat("path", "onward").alias("proof"),
    )


def verify_rows(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each row by recomputing the root from its digest and the inclusion proof for its id.

    Returns one row per input row: ``doc_id``, the recorded ``leaf``, ``subroot``, ``root`` and
    ``proof``, the recomputed ``folded_root`` and a ``verified`` flag. If several leaves share an
    id, the row is checked against one with a matching digest, falling back to the first. Ids
    missing from the manifest get nulls and fail verification.
    """
    first_entry = F.min(F.struct("tree", "index", "leaf")).alias("entry")
    first_leaves = materialize(
        manifest.leaves.groupBy("doc_id").agg(first_entry, F.count("*").alias("leaves"))
    )
    duplicate_ids = materialize_with_broadcast_hint(
        first_leaves.where("leaves > 1").select(F.col("doc_id").alias("tied"))
    )
    duplicate_id_leaves = manifest.leaves.join(
        duplicate_ids, F.col("doc_id").eqNullSafe(F.col("tied")), "left_semi"
    )
    hashed = docs.select(
        F.col("doc_id").cast("long"), leaf_digest(manifest.columns).alias("claim")
    )
    hashed = with_lookup_columns(
        hashed,
        first_leaves,
        {"doc_id": F.col("doc_id")},
        lambda match: {"at": match["entry"]},
    )
    hashed = with_lookup_columns(
        hashed,
        materialize_with_broadcast_hint(
            duplicate_id_leaves.groupBy("leaf").agg(first_entry)
        ),
        {"leaf": F.col("claim")},
        lambda match: {"at": F.coalesce(match["entry"], F.col("at"))},
    )
    hashed = materialize(hashed.select("doc_id", "claim", "at.*"))
    in_manifest = F.col("tree").isNotNull()
    rows_with_proofs = with_inclusion_proofs(hashed.where(in_manifest), manifest)
    return (
        rows_with_proofs.withColumn(
            "folded_root", compute_root_from_proof(F.col("claim"), F.col("proof"))
        )
        .unionByName(hashed.where(~in_manifest), allowMissingColumns=True)
        .select("doc_id", "leaf", "subroot", "root", "proof", "folded_root")
        .withColumn(
            "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        )
    )


def write_manifest(manifest: Manifest, folder: str) -> None:
    """Write a manifest to a new folder, header last so that a partial write cannot be read."""
    forests = {"lower": manifest.lower, "upper": manifest.upper}
    tables = {"leaves": manifest.leaves, "trees": manifest.trees}
    for name, forest in forests.items():
        tables |= {f"{name}/{tier}": blocks for tier, blocks in enumerate(forest.tiers)}
    tables["header"] = manifest.trees.sparkSession.range(1, numPartitions=1).select(
        F.lit(manifest.root).cast("string").alias("root"),
        F.lit(manifest.group_by).alias("group_by"),
        F.lit(list(manifest.columns)).alias("columns"),
        F.lit(manifest.lower.block_bits).alias("block_bits"),
        *[F.lit(len(forest.tiers)).alias(name) for name, forest in forests.items()],
    )
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}")


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    def read_table(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}")

    header = read_table("header").first()
    lower, upper = (
        MerkleForest(
            [read_table(f"{name}/{tier}") for tier in range(header[name])],
            header["block_bits"],
        )
        for name in ("lower", "upper")
    )
    tables = read_table("leaves"), read_table("trees")
    return Manifest(
        header["group_by"], header["columns"], *tables, lower, upper, header["root"]
    )
