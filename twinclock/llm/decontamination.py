"""Detect benchmark contamination in training text using spaced seeds.

A seed hashes the tokens at a mask's 1 positions and ignores those at its 0 positions, so it can
tolerate a substitution that would break every contiguous n-gram of equal weight. See Ma, Tromp and
Li, "PatternHunter", 2002, and Kucherov, Noé and Roytberg, "Multiseed Lossless Filtration", 2005.

Many items share a stem and many documents share a phrase, so the two are never joined directly on
a seed hit. Short seeds only select candidate *passages* from the corpus. Each distinct passage is
then joined to the benchmark on window-length seeds and verified once for all its occurrences.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.llm.expressions import (
    constant_array,
    hash_tokens,
    index_array,
    regex_matches,
)
from twinclock.llm.frames import (
    DOCUMENT_KEY,
    with_lookup_columns,
    select_with_document_key,
    document_key_exprs,
    merge_spans,
    materialize_with_broadcast_hint,
    materialize,
    materialize_result,
)
from twinclock.llm.sieve import apply_bloom_filter

TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Seeds shared by more than this many benchmark passages are replaced by higher-weight seeds.
_HOT_SEED_PASSAGES = 8


def _find_uncovered_substitutions(
    masks: Sequence[str], length: int, substitutions: int
) -> tuple[int, ...] | None:
    """Return passage positions whose substitution breaks every seed, or None if there are none."""
    placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in masks
        for start in range(length - len(mask) + 1)
    ]
    for positions in combinations(range(length), substitutions):
        if not any(placement.isdisjoint(positions) for placement in placements):
            return positions
    return None


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria for benchmark passages, with seed masks validated to find every match.

    Attributes:
        window: number of consecutive item tokens that must align with a document.
        substitutions: maximum number of substituted tokens per window. A shorter item must align
            in full, with the limit scaled to its length and rounded down.
        min_tokens: items shorter than this are too common to indicate contamination. They must
            match exactly and are reported only as mentions.
    """

    window: int = 13
    substitutions: int = 2
    min_tokens: int = 8
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self) -> None:
        if self.min_tokens > self.window:
            raise ValueError("min_tokens cannot exceed the window")
        if (
            uncovered := _find_uncovered_substitutions(
                self.masks, self.window, self.substitutions
            )
        ) is not None:
            raise ValueError(f"the masks miss substitutions at {uncovered}")

    def allowed(self, length: int) -> int:
        return (
            self.substitutions * length // self.window
            if length >= self.min_tokens
            else 0
        )

    def masks_for(self, length: int) -> list[str]:
        """Return the configured masks if they are lossless at ``length``, else a contiguous mask."""
        if (
            _find_uncovered_substitutions(self.masks, length, self.allowed(length))
            is None
        ):
            return [mask for mask in self.masks if len(mask) <= length]
        return ["1" * (length // (self.allowed(length) + 1))]

    def combs(self, length: int) -> Iterable[range]:
        """Return enough interleaved position sets that at least one has no substitution."""
        step = self.allowed(length) + 1
        return [range(start, length, step) for start in range(step)]

    def all_but_few(self, length: int) -> Iterable[tuple[int, ...]]:
        """Return every possible set of unsubstituted positions. Agreement on any set is a match."""
        return combinations(range(length), length - self.allowed(length))


def _token_hashes() -> Column:
    return hash_tokens(regex_matches(F.lower("text"), TOKEN_PATTERN))


def _explode_seeds(rows: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Explode ``tokens`` into one row per position (``at``) and ``mask``, with its ``seed``."""
    tokens, pos = F.col("tokens"), F.col("at")

    def compute_seed(mask: str) -> Column:
        selected_tokens = [
            tokens[pos + offset] for offset, bit in enumerate(mask) if bit == "1"
        ]
        return F.when(
            pos + len(mask) <= F.size(tokens),
            F.xxhash64(F.lit(int(mask, 2)), *selected_tokens),
        )

    exploded = rows.withColumn("at", F.explode(index_array(F.size(tokens))))
    seeds = exploded.select(
        "*", F.posexplode(F.array(*map(compute_seed, masks))).alias("mask", "seed")
    )
    return seeds.where(F.col("seed").isNotNull())


def _find_candidate_passages(
    docs: DataFrame, items: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return each document ``passage`` that contains a benchmark seed, with its token span."""
    lengths = {
        overlap.window,
        *[
            item_length
            for (item_length,) in items.select("length").distinct().collect()
        ],
    }
    masks_by_length = {length: overlap.masks_for(length) for length in lengths}
    masks = sorted(
        {mask for length_masks in masks_by_length.values() for mask in length_masks}
    )
    # Maximum offset of a seed within a passage, by length and mask. Null where the mask is unused.
    max_offsets = [
        [
            length - len(mask) if mask in masks_by_length.get(length, ()) else None
            for mask in masks
        ]
        for length in range(overlap.window + 1)
    ]
    pos = F.col("at")
    start = F.col("start")
    length = F.col("length")
    max_offset = constant_array(max_offsets, "array<int>")[length][F.col("mask")].alias(
        "slack"
    )
    seed_index = materialize_with_broadcast_hint(
        _explode_seeds(items, masks)
        .select("seed", length, max_offset)
        .dropna()
        .distinct()
    )
    context_start = F.greatest(pos - overlap.window, F.lit(0))
    context = F.slice(
        "tokens", context_start + 1, pos + overlap.window - context_start
    ).alias("context")
    return (
        apply_bloom_filter(
            _explode_seeds(
                select_with_document_key(docs, tokens=_token_hashes()), masks
            ),
            seed_index,
            F.col("seed"),
        )
        .select(*DOCUMENT_KEY, "seed", pos, context)
        .join(seed_index, "seed")
        .withColumn(
            "start",
            F.explode(F.sequence(F.greatest(pos - F.col("slack"), F.lit(0)), pos)),
        )
        .where(start + length <= context_start + F.size("context"))
        .withColumn("passage", F.slice("context", start - context_start + 1, length))
        .groupBy(*DOCUMENT_KEY, "passage", F.floor(start / length).alias("stretch"))
        .agg(F.min(start).alias("start"), F.max(start + length).alias("end"))
    )


def _with_passage_seeds(
    passages: DataFrame, window: int, get_position_sets: Callable[[int], Iterable]
) -> DataFrame:
    """Explode each passage into one ``seed`` row per position set for its length."""
    masks_by_length = [
        [
            [-(pos in positions) for pos in range(length)]
            for positions in get_position_sets(length)
        ]
        for length in range(window + 1)
    ]
    masks = constant_array(masks_by_length, "array<array<long>>")[F.size("passage")]
    masked = F.zip_with("passage", "mask", lambda token, bits: token.bitwiseAND(bits))
    return passages.withColumn("mask", F.explode(masks)).select(
        *passages.columns, F.xxhash64(masked).alias("seed")
    )


def _candidates(
    passages: DataFrame, items: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Pair each ``passage`` with a bounded number of ``known`` benchmark passages.

    The candidates always include the match with the lowest item id, if there is a match.
    """
    starts = F.explode(index_array(F.size("tokens") - F.col("length") + 1))
    benchmark_passages = (
        items.withColumn("start", starts)
        .groupBy(
            F.slice("tokens", F.col("start") + 1, F.col("length")).alias("passage")
        )
        .agg(F.min("item_id").alias("item_id"))
        .select(
            "passage",
            F.struct(F.isnull("item_id"), "item_id", "passage").alias("known"),
        )
    )
    corpus_seeds = _with_passage_seeds(passages, overlap.window, overlap.combs)
    benchmark_seeds = materialize(
        _with_passage_seeds(benchmark_passages, overlap.window, overlap.combs)
    )
    hot_seeds = materialize_with_broadcast_hint(
        benchmark_seeds.groupBy("seed")
        .count()
        .where(F.col("count") > _HOT_SEED_PASSAGES)
    )

    def refine_hot_seeds(rows: DataFrame) -> DataFrame:
        hot_passages = rows.join(hot_seeds, "seed", "left_semi").drop("seed").distinct()
        return _with_passage_seeds(hot_passages, overlap.window, overlap.all_but_few)

    cold_seeds = benchmark_seeds.join(hot_seeds, "seed", "left_anti").select(
        "seed", "known"
    )
    refined_seeds = (
        refine_hot_seeds(benchmark_seeds)
        .groupBy("seed")
        .agg(F.min("known").alias("known"))
    )
    return corpus_seeds.unionByName(refine_hot_seeds(corpus_seeds)).join(
        materialize_with_broadcast_hint(cold_seeds.unionByName(refined_seeds)), "seed"
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    items = materialize(
        benchmark.select("item_id", _token_hashes().alias("tokens"))
        .withColumn("length", F.least(F.size("tokens"), F.lit(overlap.window)))
        .where("length > 0")
    )
    occurrences = materialize(_find_candidate_passages(docs, items, overlap))
    length = F.size("passage")
    token_matches = F.zip_with(
        "passage",
        "known.passage",
        lambda doc_token, item_token: doc_token == item_token,
    )
    max_substitutions = constant_array(
        map(overlap.allowed, range(overlap.window + 1)), "int"
    )[length]
    verified = materialize_with_broadcast_hint(
        _candidates(
            materialize(occurrences.select("passage").distinct()), items, overlap
        )
        .where(F.size(F.array_remove(token_matches, True)) <= max_substitutions)
        .groupBy("passage")
        .agg(F.min("known.item_id").alias("item_id"))
        .withColumn("is_evidence", length >= overlap.min_tokens)
    )
    spans = merge_spans(
        occurrences.join(verified, "passage"), [*DOCUMENT_KEY, "item_id", "is_evidence"]
    )
    span = F.struct("start", "end", "item_id")
    is_evidence = F.col("is_evidence")
    return spans.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(F.when(is_evidence, span))).alias("overlaps"),
        F.sort_array(F.collect_list(F.when(~is_evidence, span))).alias("mentions"),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add columns for benchmark ``overlaps``, short-item ``mentions`` and a ``contaminated`` flag.

    The first two are sorted arrays of maximal spans with ``start``, ``end`` and ``item_id`` fields.
    A document is contaminated if it has any overlap. ``benchmark`` must have ``item_id`` and
    ``text`` columns; every item with at least one token is searched for. Tokens are lowercased runs
    of letters and digits, so matching ignores case, punctuation and spacing. Spans are zero-based,
    end-exclusive token offsets. A window that matches several items is assigned to the lowest id,
    nulls last. Null and empty texts on either side never match. Row counts scale linearly with text
    size, even for long or repetitive texts.

    The corpus is not shuffled as long as the benchmark seeds and the hits are small enough to
    broadcast. Otherwise the joins fall back to shuffling only the corpus seeds that pass a Bloom
    filter built from the benchmark seeds.
    """

    def build_span_columns(match: Column) -> dict[str, Column]:
        return {
            name: F.coalesce(match[name], F.array())
            for name in ("overlaps", "mentions")
        }

    matches = materialize_with_broadcast_hint(
        materialize_result(_find_overlaps, docs, benchmark, overlap)
    )
    annotated = with_lookup_columns(
        docs, matches, document_key_exprs(), build_span_columns
    )
    return annotated.withColumn("contaminated", F.size("overlaps") > 0)
