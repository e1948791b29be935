"""Cross-document substring deduplication using suffix automata over reference shards.

Matching every document against every shard would be quadratic, so text is routed first:

1. A window's *anchor* is the minimum hash of its word n-grams. Identical windows have the same
   anchor and adjacent windows usually do, so there are few anchors (Schleimer et al., "Winnowing",
   SIGMOD 2003). Only anchors shared by multiple documents are used.
2. The text around a shared anchor in its first document is a *reference* chunk, assigned to a
   shard. The corresponding text in each later document is a *reader* chunk that probes that shard.
3. Tasks build one suffix automaton per shard. The automata are then broadcast in size-limited
   batches (*waves*), and each wave's readers are matched against them.
4. A window can share an anchor with the reference without occurring in it. These few *fringe*
   windows at the edges of matches are compared with each other directly.
"""

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from twinclock.llm.automaton import Automaton, build_automaton, matching_statistics
from twinclock.llm.expressions import index_array
from twinclock.llm.frames import (
    DOCUMENT_KEY,
    with_lookup_columns,
    select_with_document_key,
    document_key_exprs,
    merge_spans,
    map_rows,
    materialize_with_broadcast_hint,
    materialize,
    materialize_result,
    to_utf8_bytes,
)
from twinclock.llm.hashing import ngram_hashes, run_starts
from twinclock.llm.holders import find_shared_hashes
from twinclock.llm.ranks import with_running_sum
from twinclock.sources.scratch import stage_sequentially

_ANCHOR_WORDS = 8
# Long documents are assigned to shards in blocks of this many windows.
_BLOCK_WINDOWS = 4096

_CHUNK_COLUMNS = [*DOCUMENT_KEY, "start", "text"]
_MATCH_SCHEMA = "doc_id long, text_hash long, start int, end int, fringe binary"


@dataclass(frozen=True)
class ShardingConfig:
    """Settings for partitioning the work. They do not affect the result.

    Attributes:
        shard_words: target size of a reference shard, in words.
        broadcast_words: number of reference words that fills a broadcast wave, at about 40 bytes
            each. Set to 0 to disable broadcasting and shuffle readers to the tasks that build
            their automata, which suits corpora that would need too many sequential waves.
        reader_words: approximate maximum number of words one task matches against one automaton.
    """

    shard_words: int = 20_000
    broadcast_words: int = 600_000
    reader_words: int = 500_000


def _window_anchors(words: Sequence[bytes], window: int) -> np.ndarray:
    ngram_size = min(window, _ANCHOR_WORDS)
    hashes = ngram_hashes(words, ngram_size)
    num_windows = max(len(words) - window + 1, 0)
    return reduce(
        np.minimum,
        [hashes[i : i + num_windows] for i in range(window - ngram_size + 1)],
    )


def _compute_shard_routes(
    texts: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Collect each document's shared anchors and their routes (2 * shard, plus 1 for readers)."""

    def extract_anchors(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            anchors = _window_anchors(text.split(), window)
            for start in range(0, len(anchors), _BLOCK_WINDOWS):
                block = anchors[start : start + _BLOCK_WINDOWS]
                yield doc_id, start, block[run_starts(block)]

    schema = "doc_id long, block int, anchors array<long>"
    block_anchors = materialize(
        map_rows(texts.select("doc_id", "text"), extract_anchors, schema)
    )
    shared_anchors = materialize(find_shared_hashes(block_anchors)).withColumnRenamed(
        "hash", "anchor"
    )
    words_per_anchor = 1 + max(window - _ANCHOR_WORDS, 0) / 2
    num_shards = max(
        math.ceil(shared_anchors.count() * words_per_anchor / sharding.shard_words), 1
    )
    is_reader = (F.col("doc_id") > F.col("owner")).cast("int")
    route = 2 * F.pmod(F.xxhash64("owner", "home"), num_shards) + is_reader
    return materialize(
        block_anchors.select("doc_id", F.explode("anchors").alias("anchor"))
        .join(shared_anchors, "anchor")
        .select("doc_id", "anchor", route.alias("route"))
        # The join scatters a document's anchors, so map-side aggregation would not help.
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("anchor"), F.collect_list("route"))
    )


def _pieces(texts: DataFrame, routes: DataFrame, window: int) -> DataFrame:
    """Extract a text chunk for each run of consecutive windows with the same route."""

    def split_into_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_hash, text, shared_anchors, shared_routes in rows:
            words = text.split()
            if len(words) < window:
                continue
            anchors, route_by_anchor = _window_anchors(words, window), dict(
                zip(shared_anchors, shared_routes)
            )
            anchor_starts = run_starts(anchors)
            anchor_routes = np.array(
                [
                    route_by_anchor.get(anchor, -1)
                    for anchor in anchors[anchor_starts].tolist()
                ]
            )
            route_starts = run_starts(anchor_routes)
            bounds = [*anchor_starts[route_starts].tolist(), len(anchors)]
            for route, start, end in zip(
                anchor_routes[route_starts].tolist(), bounds, bounds[1:]
            ):
                if route >= 0:
                    chunk = words[start : end + window - 1]
                    chunk_key = (doc_id, text_hash, start)
                    yield route // 2, route % 2 == 1, len(chunk), *chunk_key, b" ".join(
                        chunk
                    )

    return map_rows(
        texts.join(routes, "doc_id"),
        split_into_chunks,
        "shard long, reads boolean, words int, doc_id long, text_hash long, start int, text binary",
    )


def _build_shard_automaton(pieces: Iterable[Sequence]) -> Automaton:
    return build_automaton(
        (doc_id, bytes(text).split()) for *_, doc_id, _, _, text in pieces
    )


def _find_matches(
    automaton: Automaton, chunk: Sequence, window: int
) -> Iterator[tuple]:
    """Yield a reader chunk's maximal matching spans, and each unmatched window with its digest."""
    *_, doc_id, text_hash, start, text = chunk
    words = text.split()
    matched = (
        np.array(matching_statistics(automaton, words, doc_id)[window - 1 :]) >= window
    )
    bounds = [*run_starts(matched).tolist(), len(matched)]
    for run_start, run_end in zip(bounds, bounds[1:]):
        if matched[run_start]:
            yield doc_id, text_hash, start + run_start, start + run_end + window - 1, None
            continue
        for i in range(run_start, run_end):
            digest = xxh3_128_digest(b" ".join(words[i : i + window]))
            yield doc_id, text_hash, start + i, start + i + window, digest


def _build_serialized_automata(reference: DataFrame, num_partitions: int) -> DataFrame:
    def build_automata(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (wave, shard), chunks in groupby(rows, itemgetter(0, 1)):
            yield wave, shard, pickle.dumps(_build_shard_automaton(chunks))

    partitioned_df = reference.select(
        "wave", "shard", *_CHUNK_COLUMNS
    ).repartitionByRange(num_partitions, "shard")
    sorted_df = partitioned_df.sortWithinPartitions("shard", "doc_id")
    return map_rows(
        sorted_df, build_automata, "wave long, shard long, automaton binary"
    )


def _match_by_broadcast(
    pieces: DataFrame, loads: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    spark = pieces.sparkSession
    reference_words = F.col("held")
    cumulative_loads, total_words = with_running_sum(
        loads, ["shard"], reference_words, "through"
    )
    num_waves = math.ceil(total_words / sharding.broadcast_words)
    wave = F.floor((F.col("through") - reference_words) / sharding.broadcast_words)
    assigned_chunks = pieces.join(
        materialize_with_broadcast_hint(cumulative_loads.withColumn("wave", wave)),
        "shard",
    )
    num_partitions = max(num_waves, 1) * spark.sparkContext.defaultParallelism
    automata = materialize(
        _build_serialized_automata(assigned_chunks.where("NOT reads"), num_partitions),
        "wave",
    )
    salt = F.pmod(
        F.xxhash64("doc_id", "start"), F.ceil(F.col("read") / sharding.reader_words)
    )
    readers = assigned_chunks.where("reads").repartitionByRange(
        num_partitions, "shard", salt
    )
    readers = readers.select("wave", "shard", *_CHUNK_COLUMNS).sortWithinPartitions(
        "wave", "shard"
    )
    readers = materialize(readers, "wave")

    def iter_wave_matches() -> Iterator[DataFrame]:
        for wave_id in range(num_waves):
            wave_automata = automata.where(F.col("wave") == wave_id).select(
                "shard", "automaton"
            )
            broadcast_automata = spark.sparkContext.broadcast(
                dict(wave_automata.collect())
            )

            def match_partition(
                rows: Iterator[tuple], broadcast_automata=broadcast_automata
            ) -> Iterator[tuple]:
                for shard, chunks in groupby(rows, itemgetter(0)):
                    automaton = pickle.loads(broadcast_automata.value[shard])
                    for chunk in chunks:
                        yield from _find_matches(automaton, chunk, window)

            try:
                wave_readers = readers.where(F.col("wave") == wave_id).select(
                    "shard", *_CHUNK_COLUMNS
                )
                yield map_rows(wave_readers, match_partition, _MATCH_SCHEMA)
            finally:
                broadcast_automata.destroy()

    return stage_sequentially(spark, iter_wave_matches(), _MATCH_SCHEMA)


def _match_by_shuffle(
    pieces: DataFrame, loads: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    def match_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        automaton = build_automaton([])
        for (_, _, is_reader), chunks in groupby(rows, itemgetter(0, 1, 2)):
            if is_reader:
                for chunk in chunks:
                    yield from _find_matches(automaton, chunk, window)
            else:
                automaton = _build_shard_automaton(chunks)

    num_replicas = F.ceil(F.col("read") / sharding.reader_words)
    reader_salt = F.array(F.pmod(F.xxhash64("doc_id", "start"), num_replicas))
    salted_chunks = pieces.join(loads, "shard").select(
        "shard",
        F.explode(
            F.when(F.col("reads"), reader_salt).otherwise(index_array(num_replicas))
        ).alias("copy"),
        "reads",
        *_CHUNK_COLUMNS,
    )
    partitioned_df = salted_chunks.repartition("shard", "copy")
    partitioned_df = partitioned_df.sortWithinPartitions(
        "shard", "copy", "reads", "doc_id"
    )
    return materialize(map_rows(partitioned_df, match_partition, _MATCH_SCHEMA))


def _find_repeated_spans(
    texts: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    chunks = materialize(
        _pieces(texts, _compute_shard_routes(texts, window, sharding), window)
    )
    word_count = F.col("words")
    loads = materialize_with_broadcast_hint(
        chunks.groupBy("shard").agg(
            F.sum(F.when(F.col("reads"), word_count)).alias("read"),
            F.sum(F.when(~F.col("reads"), word_count)).alias("held"),
        )
    )
    match_fn = _match_by_broadcast if sharding.broadcast_words else _match_by_shuffle
    match_results = match_fn(chunks, loads, window, sharding)
    unmatched_windows = match_results.where(F.col("fringe").isNotNull())
    doc_id_ranges = unmatched_windows.groupBy("fringe").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicates = unmatched_windows.join(
        materialize(doc_id_ranges.where("last > first")), "fringe"
    ).where("doc_id > first")
    span_cols = [*DOCUMENT_KEY, "start", "end"]
    return (
        match_results.where(F.col("fringe").isNull())
        .select(span_cols)
        .union(duplicates.select(span_cols))
    )


def _compute_removal_spans(
    texts: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Merge overlapping or adjacent repeated spans into one sorted array per document."""
    spans = merge_spans(
        _find_repeated_spans(texts, window, sharding).distinct(), DOCUMENT_KEY
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return spans.groupBy(*DOCUMENT_KEY).agg(sorted_spans.alias("spans"))


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the given word spans from a binary text column. Nulls are preserved."""
    is_space = np.array([bytes([byte]).isspace() for byte in range(256)])

    def remove_word_ranges(raw: bytes, bounds: list[int]) -> bytes:
        space_mask = is_space[np.frombuffer(b" " + raw + b" .", np.uint8)]
        offsets = np.flatnonzero(space_mask[:-1] > space_mask[1:])[
            [0, *bounds, -1]
        ].tolist()
        return b"".join(
            raw[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, bounds: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), bounds.to_pylist())
        return pa.array(
            [raw and remove_word_ranges(raw, row_bounds) for raw, row_bounds in rows],
            pa.binary(),
        )

    return remove_spans_udf(text, F.sort_array(F.concat(spans["start"], spans["end"])))


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove ``text`` passages that occur in a document with a lower ID, and add ``removed_spans``.

    A word is removed if it is part of ``window`` consecutive words that also occur in such a
    document. Words are compared without normalization, against the original input rather than the
    deduplicated text. Spans are maximal; ``start`` and ``end`` are zero-based word offsets, with
    ``end`` exclusive. Remaining words keep their trailing whitespace.

    Repeats within a document or between rows with the same ID are kept. Null text stays null,
    and documents with a null ID are excluded from matching.
    """
    if window < 1:
        raise ValueError("a window needs a word")
    texts = select_with_document_key(
        docs.where(F.col("doc_id").isNotNull()), text=to_utf8_bytes()
    )
    removals = materialize_result(_compute_removal_spans, texts, window, sharding)

    def build_output_columns(removal: Column) -> dict[str, Column]:
        deduplicated_text = _remove_spans(
            F.when(removal.isNotNull(), to_utf8_bytes()), removal["spans"]
        )
        return {
            "text": F.coalesce(deduplicated_text.cast("string"), "text"),
            "removed_spans": F.coalesce(removal["spans"], F.array()),
        }

    return with_lookup_columns(
        docs, removals, document_key_exprs(), build_output_columns
    )
