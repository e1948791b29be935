"""Exact clustering of similar sets, given posting lists that cover every matching pair.

The ``sets`` table has the columns ``node``, ``size``, ``items`` and ``parity``. Each item flips one
bit of the ``parity`` bitmap, so the Hamming distance between two bitmaps is a lower bound on the
size of the sets' symmetric difference. The ``entries`` table assigns nodes to posting lists. Its
columns are ``list``, ``node`` and ``spent``, the number of the node's items known to be missing
from matches found in that list.

Two sets match when 100 * intersection >= percent * union (a Jaccard threshold). For an overlap o
and sizes m and n, that is (100 + percent) * o >= percent * (m + n). All bounds derive from this.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinclock.llm.components import connected_components
from twinclock.llm.frames import map_rows, materialize, tiled_join

PARITY_WORDS = 8

_COMMON_ITEMS = 1 << 15


def _count_shared_items(sets: DataFrame) -> DataFrame:
    """Return the ``count`` of each item found in multiple sets, pre-aggregating within tasks."""

    def count_items(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = Counter()
        for (items,) in rows:
            counts.update(items)
            if len(counts) > _COMMON_ITEMS:
                yield from counts.items()
                counts.clear()
        yield from counts.items()

    counts = map_rows(
        sets.select("items"), count_items, "list long, count long"
    ).groupBy("list")
    return counts.agg(F.sum("count").alias("count")).where("count > 1")


def build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Index each set by enough of its rarest items to guarantee that matching sets share one.

    This is prefix filtering, as in Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection", WWW 2008. A set with too many items that no other set contains is not indexed. A
    fixed number of the most frequent items are ranked map-side, so text shared by a very large
    cluster is not shuffled once per member.
    """
    item_counts = materialize(_count_shared_items(sets))
    frequency_order = [F.desc("count"), "list"]
    top_items = (
        item_counts.orderBy(*frequency_order).limit(_COMMON_ITEMS).toArrow()["list"]
    )
    ranks = {item: rank for rank, item in enumerate(top_items.to_pylist())}

    def split_by_frequency(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, size, items in rows:
            common_items = sorted(ranks.keys() & items, key=ranks.get)
            suffix_length = -(-percent * size // 100) - 1
            rare_items = [item for item in items if item not in ranks]
            yield node, size, len(common_items), common_items[suffix_length:][
                ::-1
            ], rare_items

    schema = "node long, size long, common long, rarest_common array<long>, others array<long>"
    split_sets = materialize(
        map_rows(sets.select("node", "size", "items"), split_by_frequency, schema)
    )
    set_cols = ["node", "size", "common"]
    common_count = F.col("common")
    common_df = split_sets.select(
        *set_cols, F.posexplode("rarest_common").alias("place", "list")
    )
    rare_df = split_sets.select(*set_cols, F.explode("others").alias("list")).join(
        item_counts, "list"
    )
    rare_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(*frequency_order)
    )
    return (
        common_df.select(
            "list", *set_cols, (common_count - F.col("place")).alias("left")
        )
        .union(rare_df.select("list", *set_cols, common_count + rare_rank))
        .where(100 * F.col("left") >= percent * F.col("size"))
        .select("list", "node", (F.col("size") - F.col("left")).alias("spent"))
    )


def _passes_candidate_filters(a: Column, b: Column, percent: int) -> Column:
    xor_words = [
        a["parity"][word].bitwiseXOR(b["parity"][word]) for word in range(PARITY_WORDS)
    ]
    hamming_distance = sum(map(F.bit_count, xor_words))
    return (
        (a["size"] <= b["reach"])
        & (b["size"] <= a["reach"])
        & (
            (100 + percent) * hamming_distance
            <= (100 - percent) * (a["size"] + b["size"])
        )
    )


def _pair_with_leaders(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pair each entry that could have a match (``a``) with its posting list's leader (``b``).

    An entry's ``reach`` is the size of the largest set it could match. The leader is the entry
    with the highest reach relative to its size.
    """
    size = F.col("size")
    max_match_size = F.floor((100 + percent) * (size - F.col("spent")) / percent) - size
    slack = ((max_match_size - size) / size).alias("slack")
    enriched_entries = entries.join(sets, "node").select(
        "list",
        F.struct(slack, "node", "size", max_match_size.alias("reach"), "parity").alias(
            "a"
        ),
    )
    list_stats = enriched_entries.groupBy("list").agg(
        F.max("a").alias("b"),
        F.min("a.size").alias("smallest"),
        F.max("a.reach").alias("widest"),
    )
    return (
        enriched_entries.join(materialize(list_stats.where("b.slack >= 0")), "list")
        .where("a.reach >= smallest AND a.size <= widest")
        .select("list", "a", "b")
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""
    node_cols = ["a.node", "b.node"]
    pairs = candidates.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    root_sets = sets.select(F.col("node").alias("root"), F.col("items").alias("others"))
    overlap = F.size(F.array_intersect("items", "others")).cast("long")
    return (
        pairs.distinct()
        .join(sets, "node")
        .join(root_sets, "root")
        .where(
            (100 + percent) * overlap >= percent * (F.col("size") + F.size("others"))
        )
        .select("node", "root")
    )


def cluster_similar_sets(
    entries: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return connected components (``node``, ``root``) of matching sets that share a posting list.

    Each entry is first compared with its list's leader, which connects most of a cluster in linear
    time. Only entries outside their leader's component are then compared with the rest of the list.
    Every pair is therefore verified, pruned by an exact bound, or already transitively connected.
    """
    a, b = F.col("a"), F.col("b")
    is_candidate = _passes_candidate_filters(a, b, percent)
    leader_pairs = materialize(_pair_with_leaders(materialize(entries), sets, percent))
    candidates = leader_pairs.where((a["node"] != b["node"]) & is_candidate)
    components = connected_components(_verify_candidates(candidates, sets, percent))

    for side in ("a", "b"):
        node = F.col(side)["node"]
        leader_pairs = leader_pairs.join(components, node == F.col("node"), "left")
        leader_pairs = leader_pairs.withColumn(
            side, F.col(side).withField("root", F.coalesce("root", node))
        )
        leader_pairs = leader_pairs.drop("node", "root")
    labeled = materialize(
        leader_pairs.select("list", "a.*", (a["root"] != b["root"]).alias("outside"))
    )
    needs_comparison = F.when(b["outside"], a["root"] < b["root"]).otherwise(True)
    remaining = tiled_join(
        labeled.where("outside"), labeled, "list", needs_comparison & is_candidate
    )
    return connected_components(
        components.unionByName(_verify_candidates(remaining, sets, percent))
    )
