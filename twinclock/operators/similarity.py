"""Nearest-neighbour search over sets, and connected components of the resulting graph."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinclock.operators.ordered import (
    build_ordered_groups,
    previous_value,
    running_aggregate,
    total,
)
from twinclock.sources.scratch import stage_lookup, stage

# Candidates scored per set for the initial bound. More tighten it without changing the result.
_MAX_INITIAL_CANDIDATES = 3

_SET_KEYS = ["scope", "id"]


def _neighbor_sort_key(
    overlap: Column, size: Column, other_size: Column, other_id: Column
) -> Column:
    """Return a struct that sorts neighbours by descending Jaccard similarity, then ascending id."""
    return F.struct(
        (-overlap / (size + other_size - overlap)).alias("rank"),
        other_id.alias("other"),
    )


def _set_digest(member_col: str) -> Column:
    """Return an aggregate that computes an order-independent 128-bit hash of distinct members."""
    return F.struct(
        *[F.bit_xor(F.xxhash64(F.lit(salt), member_col)).alias(salt) for salt in "ab"]
    )


def _merge_equivalent_items(members_df: DataFrame) -> DataFrame:
    """Merge items that belong to exactly the same sets, recording their count as ``weight``."""
    item_digests_df = members_df.groupBy("scope", "item").agg(
        _set_digest("id").alias("holders")
    )
    merged_df = item_digests_df.groupBy("scope", "holders").agg(
        F.min("item").alias("item"), F.count("*").alias("weight")
    )
    return members_df.join(merged_df.drop("holders"), ["scope", "item"])


def _build_postings(items_df: DataFrame) -> DataFrame:
    """Build an inverted index with one row per set and shared item.

    In each posting list, ordered by size and id, ``leader`` is the first set and ``peer`` the
    previous one. ``remaining`` is the total weight of this item and the set's more frequent items.
    """
    posting = F.struct("size", "id")
    posting_lists = build_ordered_groups(items_df, ["scope", "item"], ["size", "id"])
    shared_items_df = stage(
        posting_lists.scan(
            rarity=total(F.lit(-1)),
            leader=running_aggregate(F.min, posting),
            peer=previous_value(posting),
        )
        .where(F.col("rarity") < -1)
        .rows
    )
    items_by_frequency = build_ordered_groups(
        shared_items_df, _SET_KEYS, ["rarity", "item"]
    )
    return items_by_frequency.scan(
        remaining=running_aggregate(F.sum, F.col("weight"))
    ).rows


def _find_initial_candidates(postings_df: DataFrame) -> DataFrame:
    """Select a few candidates per set from the adjacent and first entries of its posting lists."""
    current = F.struct("size", "id")
    peer = F.col("peer")
    leader = F.col("leader")
    pairs = [
        (current, peer),
        (peer, current),
        (current, F.when(leader != peer, leader)),
    ]
    pairs_df = postings_df.select(
        "scope",
        F.inline(F.array(*[F.struct(a.alias("a"), b.alias("b")) for a, b in pairs])),
    ).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    estimated_sort_key = _neighbor_sort_key(
        F.count("*"), F.col("a.size"), F.col("b.size"), F.col("b.id")
    )
    ranking_window = Window.partitionBy("scope", "a").orderBy("promise")
    return (
        pairs_df.groupBy("scope", "a", "b")
        .agg(estimated_sort_key.alias("promise"))
        .withColumn("place", F.row_number().over(ranking_window))
        .where(F.col("place") <= _MAX_INITIAL_CANDIDATES)
        .select("scope", "a.id", "promise.other")
    )


def _find_remaining_candidates(postings_df: DataFrame, best_df: DataFrame) -> DataFrame:
    """Find the candidates that could still outrank each set's current best neighbour.

    Two sets have no overlap before their rarest common item, so their suffix weights from that
    item on give an upper bound on similarity. Most items are pruned by checking only the first
    entry of their posting list, and are never joined with the full list.
    """
    size = F.col("size")
    remaining = F.col("remaining")
    leader = F.col("leader")
    # A set containing all remaining items is at least that large, and no smaller than the leader.
    # The leader's id is a lower bound on its id only when the leader's size sets the size bound.
    best_case_key = _neighbor_sort_key(
        remaining,
        size,
        F.greatest(remaining, leader["size"]),
        F.when(leader["size"] >= remaining, leader["id"]),
    )
    probes_df = (
        postings_df.where(~F.col("has_twin"))
        .join(best_df, _SET_KEYS)
        .where(best_case_key < F.col("best"))
    )
    other_postings_df = postings_df.select(
        "scope",
        "item",
        F.col("id").alias("other"),
        size.alias("other_size"),
        remaining.alias("other_remaining"),
    )
    pair_bound = _neighbor_sort_key(
        F.least(remaining, "other_remaining"), size, F.col("other_size"), F.col("other")
    )
    return (
        probes_df.join(other_postings_df, ["scope", "item"])
        .where((F.col("other") != F.col("id")) & (pair_bound < F.col("best")))
        .select(*_SET_KEYS, "other")
        .distinct()
    )


def _score_candidates(pairs_df: DataFrame, postings_df: DataFrame) -> DataFrame:
    other_postings_df = postings_df.select(*_SET_KEYS, "item", "size").toDF(
        "scope", "other", "item", "other_size"
    )
    sort_key = _neighbor_sort_key(
        F.sum("weight"), F.col("size"), F.col("other_size"), F.col("other")
    )
    return (
        pairs_df.join(postings_df, _SET_KEYS)
        .join(other_postings_df, ["scope", "item", "other"])
        .groupBy(*_SET_KEYS, "size", "other", "other_size")
        .agg(sort_key.alias("best"))
        .select(*_SET_KEYS, "best")
    )


def find_nearest_neighbors(members_df: DataFrame) -> DataFrame:
    """Return each set's ``size`` and exact nearest neighbour by Jaccard similarity (``link``).

    ``members_df`` has distinct rows of ``scope``, set ``id`` and ``item``; sets are never collected
    into a single row. The search is limited to each scope, and ties go to the smaller id. A set
    with no overlap links to itself, and duplicate sets all link to the smallest id among them.

    To avoid comparing all pairs, identical sets and items are deduplicated, a few cheap candidates
    give each set a lower bound on similarity, and only sets that could beat it are scored. This is
    prefix and positional filtering as in Xiao et al., "Top-k Set Similarity Joins", ICDE 2009.
    """
    items_df = stage(_merge_equivalent_items(members_df))
    set_aggs = F.sum("weight").alias("size"), _set_digest("item").alias("digest")
    sets_df = stage(items_df.groupBy(*_SET_KEYS).agg(*set_aggs))
    distinct_sets_df = sets_df.groupBy("scope", "size", "digest").agg(
        F.min("id").alias("id"), (F.count("*") > 1).alias("has_twin")
    )
    postings_df = stage(
        _build_postings(items_df.join(distinct_sets_df.drop("digest"), _SET_KEYS))
    )
    best_agg = F.min("best").alias("best")
    initial_best_df = stage_lookup(
        _score_candidates(_find_initial_candidates(postings_df), postings_df)
        .groupBy(*_SET_KEYS)
        .agg(best_agg)
    )
    remaining_scores_df = _score_candidates(
        _find_remaining_candidates(postings_df, initial_best_df), postings_df
    )
    nearest_df = (
        remaining_scores_df.unionByName(initial_best_df)
        .groupBy(*_SET_KEYS)
        .agg(best_agg)
    )
    link = F.coalesce(F.when(~F.col("has_twin"), F.col("best.other")), "id")
    links_df = distinct_sets_df.join(nearest_df, _SET_KEYS, "left").select(
        "scope", "digest", link.alias("link")
    )
    return sets_df.join(links_df, ["scope", "digest"]).drop("digest")


def resolve_components(links_df: DataFrame) -> DataFrame:
    """Replace each ``link`` with the representative id of its connected component.

    Nearest-neighbour links have no cycle longer than two. Each iteration replaces a link with its
    target's link (pointer jumping), so the iteration count is logarithmic in the chain length.
    """
    link, next_link = F.col("link"), F.col("onward")
    updated_link = F.when(next_link == F.col("id"), F.least("id", link)).otherwise(
        next_link
    )
    links_df = stage_lookup(links_df.withColumn("moved", F.lit(True)))
    while not links_df.where("moved").isEmpty():
        targets_df = links_df.select(
            "scope", F.col("id").alias("link"), link.alias("onward")
        )
        links_df = stage_lookup(
            links_df.join(targets_df, ["scope", "link"])
            .withColumns({"link": updated_link, "moved": updated_link != link})
            .drop("onward")
        )
    return links_df.drop("moved")
