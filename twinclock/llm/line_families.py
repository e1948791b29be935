"""Find each line's earliest near duplicate in large clusters, without comparing all pairs.

A *bucket* contains lines that share a segment. Each line is compared in order with the bucket's
earliest lines, its *heads*, stopping at the first match. In a cluster of similar lines, such as
counters or dates, this resolves nearly every line. The remaining lines of a large bucket are
re-segmented without the text they all share, and the process repeats on the smaller buckets. No
match is lost, because removing common text from two lines never increases their edit distance.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from os.path import commonprefix

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from twinclock.llm.edit_distance import PARITY_COLUMNS, banded_distance, segment_shifts
from twinclock.llm.expressions import index_array
from twinclock.llm.frames import map_rows, materialize_with_broadcast_hint, materialize
from twinclock.operators.joins import union_all

# Up to this limit, Spark applies a top-N-per-group filter before the shuffle.
HEADS = 1000
# Approximate number of other lines that a task compares against its replica of a bucket's heads.
_LINES_PER_REPLICA = 2000

_MATCH_COLUMNS = ["is_head", "seeks", "place", "text", "rest", "frame", *PARITY_COLUMNS]


def _common_affix_lengths(texts: Sequence[str]) -> tuple[int, int, int]:
    """Return the lengths of the common prefix, the common suffix and the shortest text."""
    reversed_texts = [text[::-1] for text in texts]
    return (
        len(commonprefix(texts)),
        len(commonprefix(reversed_texts)),
        min(map(len, texts)),
    )


def _strip_common_affixes(text: str, affix_lengths: Sequence[int]) -> str:
    prefix_len, suffix_len, min_len = affix_lengths
    return text[prefix_len : len(text) - min(suffix_len, min_len - prefix_len)]


def _segment_keys(
    text: str, affix_lengths: Sequence[int], max_edits: int
) -> set[tuple[str, bool, str]]:
    """Return the segment keys of the affix-stripped text, plus probes for its bucket's shorter lines.

    Each item holds the key, whether it is the text's own segment, and the stripped text without it.
    """
    stripped = _strip_common_affixes(text, affix_lengths)
    segments = set()
    for length_diff in range(min(len(text) - affix_lengths[-1], max_edits) + 1):
        length = len(stripped) - length_diff
        for segment, shift in (
            segment_shifts(length_diff, max_edits) if length > max_edits else [(0, 0)]
        ):
            start, end = (
                i * length // (max_edits + 1) + shift for i in (segment, segment + 1)
            )
            key = f"{length} {segment} {stripped[start:end]}"
            segments.add((key, not length_diff, stripped[:start] + stripped[end:]))
    return segments


def find_first_matches(rows: Iterator[tuple], max_edits: int) -> Iterator[tuple]:
    """Yield (position, first matching head's position, distance) for a bucket's probe lines.

    Rows must contain ``_MATCH_COLUMNS`` and be sorted by ``place``. ``seeks`` marks a probe line.
    """
    heads, non_heads = [], ()
    for row in rows:
        if not row[0]:
            non_heads = chain([row], rows)
            break
        heads.append(row)
    if len(heads) == 1 and not non_heads:
        return
    _, _, positions, texts, remainders, head_affix_lengths, *bitmaps = zip(*heads)
    affix_lengths = head_affix_lengths[0] or _common_affix_lengths(remainders)
    heads_by_key = defaultdict(list)
    for head, remainder in enumerate(remainders):
        for key, _, _ in _segment_keys(remainder, affix_lengths, max_edits):
            heads_by_key[key].append(head)
    inverted_index = {key: np.array(head_ids) for key, head_ids in heads_by_key.items()}
    lengths = np.array(list(map(len, texts)))
    bitmaps = np.array(bitmaps, np.int64)
    max_hamming = np.array([[bits * max_edits] for bits in PARITY_COLUMNS.values()])
    for i, (_, is_probe, position, text, remainder, _, *line_bitmaps) in enumerate(
        chain(heads, non_heads)
    ):
        shares_segment = np.zeros(len(heads), bool)
        for key, _, _ in (
            _segment_keys(remainder, affix_lengths, max_edits) if is_probe else ()
        ):
            if key in inverted_index:
                shares_segment[inverted_index[key]] = True
        if not len(candidates := np.flatnonzero(shares_segment[:i])):
            continue
        hamming = np.bitwise_count(
            (bitmaps[:, candidates] ^ np.array(line_bitmaps)[:, None]).view(np.uint64)
        )
        for head in candidates[
            (hamming <= max_hamming - np.abs(lengths[candidates] - len(text))).all(0)
        ].tolist():
            pair_affixes = _common_affix_lengths([text, texts[head]])
            if distance := banded_distance(
                _strip_common_affixes(text, pair_affixes),
                _strip_common_affixes(texts[head], pair_affixes),
                max_edits,
            ):
                yield position, positions[head], distance
                break


def _common_prefix_length(text: Column) -> Column:
    """Aggregate a group's common prefix length by comparing only its minimum and maximum text."""
    matches = F.zip_with(
        F.split(F.min(text), ""), F.split(F.max(text), ""), lambda a, b: a == b
    )
    return F.array_position(F.array_append(F.array_compact(matches), False), False) - 1


def _find_large_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets with over ``HEADS`` lines, with their last head and common affix lengths."""
    remainder = F.col("rest")
    large_buckets = materialize_with_broadcast_hint(
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            (F.bool_or("owns") & F.bool_or("seeks")).alias("matters"),
        )
        .where(F.col("size") > HEADS)
    )
    active_members = members.join(large_buckets.where("matters"), "bucket", "left_semi")
    rank = (
        F.row_number().over(Window.partitionBy("bucket").orderBy("place")).alias("rank")
    )
    ranked = active_members.select("bucket", F.col("place").alias("last_head"), rank)
    affix_lengths = F.array(
        _common_prefix_length(remainder),
        _common_prefix_length(F.reverse(remainder)),
        F.min(F.length(remainder)),
    )
    bucket_affixes = active_members.groupBy("bucket").agg(affix_lengths.alias("frame"))
    bucket_stats = ranked.where(F.col("rank") == HEADS).join(bucket_affixes, "bucket")
    return materialize_with_broadcast_hint(
        large_buckets.join(bucket_stats, "bucket", "left")
    )


def _match_bucket_heads(
    members: DataFrame, large_buckets: DataFrame, max_edits: int
) -> DataFrame:
    def match_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (bucket, _), group in groupby(rows, itemgetter(0, 1)):
            for link in find_first_matches((row[2:] for row in group), max_edits):
                yield bucket, *link

    is_head = F.coalesce(F.col("place") <= F.col("last_head"), F.lit(True))
    n_replicas = F.coalesce(F.ceil(F.col("size") / _LINES_PER_REPLICA), F.lit(1))
    replica_ids = F.when(is_head, index_array(n_replicas)).otherwise(
        F.array(F.pmod(F.xxhash64("place"), n_replicas))
    )
    is_probe = F.col("seeks") & (~is_head | (F.col("copy") == 0))
    partitioned = (
        members.join(large_buckets, "bucket", "left")
        .where(F.coalesce("matters", F.lit(True)))
        .withColumn("copy", F.explode(replica_ids))
        .withColumns({"is_head": is_head, "seeks": is_probe})
        .select("bucket", "copy", *_MATCH_COLUMNS)
        .repartition("bucket", "copy")
        .sortWithinPartitions("bucket", "copy", "place")
    )
    position_type = members.schema["place"].dataType.simpleString()
    return map_rows(
        partitioned,
        match_partition,
        f"bucket long, place {position_type}, earlier {position_type}, distance int",
    )


def _rebucket_by_segment(members: DataFrame, max_edits: int) -> DataFrame:
    """Assign each line to a new bucket for each of its ``_segment_keys``."""

    def explode_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for bucket, text, affix_lengths, *line_values in rows:
            for key, is_own_segment, remainder in _segment_keys(
                text, affix_lengths, max_edits
            ):
                yield xxh3_64_intdigest(
                    f"{bucket} {key}".encode()
                ) >> 1, is_own_segment, remainder, *line_values

    lines = members.select("seeks", "place", "text", *PARITY_COLUMNS)
    input_df = members.select("bucket", "rest", "frame", *lines.columns)
    line_schema = ", ".join(f"{name} {dtype}" for name, dtype in lines.dtypes)
    return map_rows(
        input_df,
        explode_segments,
        f"bucket long, owns boolean, rest string, {line_schema}",
    )


def find_earliest_links(members: DataFrame, max_edits: int) -> DataFrame:
    """Link each line's ``place`` to ``earlier`` matches, including the earliest in its buckets.

    ``members`` has one row per ``bucket`` and distinct line, with its ``place``, ``text`` and
    bitmaps. Each line gets at most one link from each bucket it is assigned to.
    """
    initial_columns = {"owns": F.lit(True), "seeks": F.lit(True), "rest": F.col("text")}
    members = members.withColumns(initial_columns)
    links = []
    while True:
        members = materialize(members)
        large_buckets = _find_large_buckets(members)
        links.append(
            materialize(_match_bucket_heads(members, large_buckets, max_edits))
        )
        non_heads = materialize(
            members.join(large_buckets, "bucket")
            .where(F.col("place") > F.col("last_head"))
            .join(
                links[-1].dropDuplicates(["bucket", "place"]),
                ["bucket", "place"],
                "left",
            )
            .withColumn("seeks", F.col("seeks") & F.col("earlier").isNull())
        )
        unresolved_buckets = materialize_with_broadcast_hint(
            non_heads.where("seeks").select("bucket").distinct()
        )
        if unresolved_buckets.isEmpty():
            return union_all(links).drop("bucket")
        members = _rebucket_by_segment(
            non_heads.join(unresolved_buckets, "bucket", "left_semi"), max_edits
        )
