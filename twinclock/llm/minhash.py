"""Near-duplicate document detection using MinHash LSH with tensored banding.

Standard banding computes new minhashes for every hash table. Here each document gets two
collections of m half keys, and each (left, right) pair is the key for one table, so m² tables
need only 2m half keys (Andoni and Indyk, "Near-Optimal Hashing Algorithms for Approximate Nearest
Neighbor in High Dimensions", and Christiani, "Fast Locality-Sensitive Hashing Frameworks", 2019).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from twinclock.llm.frames import (
    DOCUMENT_KEY,
    with_lookup_columns,
    select_with_document_key,
    document_key_exprs,
    map_rows,
    materialize_with_broadcast_hint,
    materialize,
    materialize_result,
    to_utf8_bytes,
)
from twinclock.llm.hashing import ngram_hashes
from twinclock.llm.set_links import (
    PARITY_WORDS,
    cluster_similar_sets,
    build_prefix_index,
)

_SHINGLES_PER_PASS = 1024


@dataclass(frozen=True)
class LshConfig:
    """LSH candidate generation settings. None of them can cause false positive matches.

    Attributes:
        half: the number of minhashes per half key.
        miss: the maximum probability that two sets exactly at the threshold share no bucket key.
        crowded: the hot bucket threshold. Larger buckets use prefix filtering on their members'
            rarest shingles, which is exact and stays cheap for large near-duplicate clusters.
    """

    half: int = 4
    miss: float = 1e-6
    crowded: int = 32
    seed: int = 0

    def collection_size(self, similarity: float) -> int:
        """Return the half key count per side. A pair is missed if either side has no match."""
        mismatch_prob = 1 - similarity**self.half
        return math.ceil(math.log(self.miss / 2, mismatch_prob)) if mismatch_prob else 1


def hash_shingles(text: bytes, size: int) -> np.ndarray:
    """Return sorted, distinct shingle hashes. A text under ``size`` words is a single shingle."""
    words = text.lower().split()
    hashes = np.sort(ngram_hashes(words, min(size, len(words))))
    return np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))


def _compute_signatures(
    texts: DataFrame, shingle: int, percent: int, banding: LshConfig
) -> DataFrame:
    """Compute each document's shingle set size, digest and half keys. Left half keys are even."""
    n_half_keys = 2 * banding.collection_size(percent / 100)
    rng = np.random.default_rng(banding.seed)
    permutations = (
        rng.integers(1 << 32, size=(n_half_keys * banding.half, 1), dtype=np.uint32) | 1
    )
    coefficients = rng.integers(1 << 63, size=(n_half_keys, banding.half))
    side_bits = np.arange(n_half_keys) % 2

    def compute_half_keys(hashes: np.ndarray) -> np.ndarray:
        high_bits = (hashes >> 32).astype(np.uint32)
        minhashes = np.full(len(permutations), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(high_bits), _SHINGLES_PER_PASS):
            permuted = permutations * high_bits[start : start + _SHINGLES_PER_PASS]
            np.minimum(minhashes, permuted.min(axis=1), out=minhashes)
        return (minhashes.reshape(coefficients.shape) * coefficients).sum(
            axis=1
        ) << 1 | side_bits

    def generate_signatures(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_hash, text in rows:
            hashes = hash_shingles(text, shingle)
            yield doc_id, text_hash, len(hashes), xxh3_128_digest(
                hashes
            ), compute_half_keys(hashes)

    schema = "doc_id long, text_hash long, size long, digest binary, halves array<long>"
    return map_rows(texts, generate_signatures, schema)


def _build_lsh_bucket_keys(nodes: DataFrame) -> DataFrame:
    """Build each node's LSH bucket keys, skipping half keys that no other node shares."""
    half_keys = nodes.select("node", F.explode("halves").alias("half"))
    shared_half_keys = materialize(
        half_keys.groupBy("half").count().where("count > 1").select("half")
    )
    is_left = F.col("half") % 2 == 0
    half_keys_by_node = materialize(
        half_keys.join(shared_half_keys, "half", "left_semi")
        .groupBy("node")
        .agg(
            F.collect_list(F.when(is_left, F.col("half"))).alias("lefts"),
            F.collect_list(F.when(~is_left, F.col("half"))).alias("rights"),
        )
    )
    return (
        half_keys_by_node.select("node", "rights", F.explode("lefts").alias("left"))
        .select("node", "left", F.explode("rights").alias("right"))
        .select("node", F.xxhash64("left", "right").alias("key"))
    )


def _build_shingle_sets(texts: DataFrame, nodes: DataFrame, shingle: int) -> DataFrame:
    n_bits = 64 * PARITY_WORDS

    def generate_shingle_sets(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, in_hot_bucket, text in rows:
            hashes = hash_shingles(text, shingle)
            parity = np.packbits(
                np.bincount(hashes % n_bits, minlength=n_bits) & 1
            ).view(np.int64)
            yield node, in_hot_bucket, len(hashes), hashes, parity

    candidate_texts = texts.join(
        materialize_with_broadcast_hint(nodes.select(*DOCUMENT_KEY, "node", "crowded")),
        DOCUMENT_KEY,
    )
    return map_rows(
        candidate_texts.dropDuplicates(["node"]).select("node", "crowded", "text"),
        generate_shingle_sets,
        "node long, crowded boolean, size long, items array<long>, parity array<long>",
    )


def _find_components(
    texts: DataFrame, nodes: DataFrame, shingle: int, percent: int, banding: LshConfig
) -> DataFrame:
    keys = _build_lsh_bucket_keys(nodes)
    buckets = materialize(keys.groupBy("key").count().where("count > 1"))
    is_hot_bucket = (F.col("count") > banding.crowded).alias("crowded")
    members = materialize(
        keys.join(buckets, "key").select("key", "node", is_hot_bucket)
    )
    candidates = members.groupBy("node").agg(F.max("crowded").alias("crowded"))
    shingle_sets = materialize(
        _build_shingle_sets(texts, nodes.join(candidates, "node"), shingle)
    )

    # The same nodes collide in many hash tables, so deduplicate the posting lists.
    posting_lists = members.where(~F.col("crowded")).groupBy("key")
    posting_lists = posting_lists.agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    ).select("nodes")
    postings = posting_lists.distinct().select(
        F.xxhash64("nodes").alias("list"),
        F.explode("nodes").alias("node"),
        F.lit(0).alias("spent"),
    )
    postings = postings.unionByName(
        build_prefix_index(shingle_sets.where("crowded"), percent)
    )
    return cluster_similar_sets(postings, shingle_sets, percent)


def _assign_components(
    texts: DataFrame, shingle: int, percent: int, banding: LshConfig
) -> DataFrame:
    """Return each document's shingle set ``size`` and, if the set is a node, ``component_id``."""
    signatures = materialize(_compute_signatures(texts, shingle, percent, banding))
    nodes = materialize(
        signatures.where("size > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min(F.struct(*DOCUMENT_KEY, "halves")).alias("first"))
        .select("digest", "first.*", F.monotonically_increasing_id().alias("node"))
    )
    node_roots = nodes.join(
        _find_components(texts, nodes, shingle, percent, banding), "node", "left"
    )
    node_roots = materialize(
        node_roots.select("digest", "doc_id", F.coalesce("root", "node").alias("root"))
    )
    component_ids = materialize(
        node_roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    components_by_digest = node_roots.join(component_ids, "root").select(
        "digest", "component_id"
    )
    documents = signatures.select(*DOCUMENT_KEY, "size", "digest").distinct()
    return documents.join(components_by_digest, "digest", "left").drop("digest")


def group_near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    shingle: int = 5,
    banding: LshConfig = LshConfig(),
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``component_id`` and ``kept``.

    Each document is represented by its set of ``shingle``-word n-grams after ASCII lowercasing;
    shorter documents form one shingle. Documents are linked if their Jaccard similarity, verified
    on the full sets, is at least ``percent``. ``component_id`` is the smallest id in the connected
    component. ``kept`` flags every row with that id, so duplicate rows are preserved.

    Documents with no words or a null id are never linked and always kept. Identical sets are
    collapsed into one node before the search, so a heavily duplicated text is searched only once.
    """
    if not 0 < percent <= 100 or shingle < 1:
        raise ValueError("percent must lie in (0, 100], and a shingle needs a word")
    texts = select_with_document_key(docs, text=to_utf8_bytes())
    assignments = materialize_result(
        _assign_components, texts, shingle, percent, banding
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        doc_id = F.col("doc_id")
        component_id = F.when(
            doc_id.isNotNull(), F.coalesce(match["component_id"], doc_id)
        )
        return {
            "n_shingles": match["size"],
            "component_id": component_id,
            "kept": component_id.eqNullSafe(doc_id),
        }

    return with_lookup_columns(
        docs, assignments, document_key_exprs(), build_output_columns
    )
