"""Quality filtering using heuristic rules and a hashed n-gram likelihood ratio.

The ratio compares two multinomials over hashed unigrams and bigrams, one fitted on trusted text
and one on the raw corpus (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023). Documents are filtered by a score threshold instead of being resampled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.llm.expressions import (
    WORD_PATTERN,
    constant_array,
    hash_tokens,
    let,
    regex_matches,
    null_to_empty,
    words,
)
from twinclock.llm.frames import with_struct_fields

# Alphanumeric runs and punctuation runs. Case is preserved so all-caps text affects the score.
TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Attributes:
        max_repeat_percent: maximum percentage of words covered by windows repeated in the text.
        min_score: minimum mean log-likelihood ratio per n-gram, in nats. Zero means the text is
            equally likely under both models; the negative default allows for sampling noise.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_score: float = -0.1


def _ngram_buckets(
    token_hash: Column, next_hash: Column, num_buckets: int
) -> tuple[Column, Column]:
    """Return a token's unigram and bigram buckets. ``next_hash`` is null for the last token."""
    return F.pmod(token_hash, num_buckets), F.pmod(
        F.hash(token_hash, next_hash), num_buckets
    )


def _explode_ngram_buckets(docs: DataFrame, num_buckets: int) -> DataFrame:
    """Return one ``bucket`` row per n-gram. Hashing rows uses codegen, unlike array elements."""
    tokens = docs.select(regex_matches("text", TOKEN_PATTERN).alias("tokens"))
    # A non-outer explode would add an empty-array filter that tokenizes each text a second time.
    exploded = tokens.select(
        "tokens", F.posexplode_outer("tokens").alias("at", "token")
    )
    next_token = F.get("tokens", F.col("at") + 1)
    buckets = _ngram_buckets(
        F.hash("token"), F.when(next_token.isNotNull(), F.hash(next_token)), num_buckets
    )
    return exploded.where("token IS NOT NULL").select(
        F.explode(F.array(*buckets)).alias("bucket")
    )


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, buckets: int = 1 << 14, smoothing: float = 10.0
) -> list[float]:
    """Compute the log ratio of each bucket's probability in trusted text to that in raw text.

    All texts in both DataFrames are counted, and only per-bucket totals are collected to the
    driver. ``smoothing`` is added to each trusted count and proportionally to each raw count, so
    sparse buckets have a log ratio near zero. If either input has no text, all ratios are zero.
    """
    count_dfs = [
        _explode_ngram_buckets(df, buckets)
        .groupBy("bucket")
        .count()
        .withColumn("side", F.lit(side))
        for side, df in enumerate((trusted, raw))
    ]
    counts = [[0] * buckets, [0] * buckets]
    for bucket, count, side in count_dfs[0].union(count_dfs[1]).collect():
        counts[side][bucket] = count
    trusted_total, raw_total = map(sum, counts)
    if not trusted_total or not raw_total:
        return [0.0] * buckets
    return [
        round(
            math.log(
                (trusted_count + smoothing)
                / (raw_count * trusted_total / raw_total + smoothing)
            ),
            4,
        )
        for trusted_count, raw_count in zip(*counts)
    ]


def _quality_score(text: Column, log_ratios: Sequence[float]) -> Column:
    ratio_table = constant_array(log_ratios, "double")

    def sum_ngram_ratios(token_hash: Column, next_hash: Column) -> Column:
        unigram, bigram = _ngram_buckets(token_hash, next_hash, len(log_ratios))
        return ratio_table[unigram] + ratio_table[bigram]

    def mean_log_ratio(hashes: Column) -> Column:
        ratios = F.zip_with(
            hashes, F.slice(hashes, 2, F.size(hashes)), sum_ngram_ratios
        )
        total = F.aggregate(ratios, F.lit(0.0), lambda acc, x: acc + x)
        return total / F.greatest(2 * F.size(hashes), F.lit(1))

    return let(
        F.transform(regex_matches(text, TOKEN_PATTERN), lambda token: F.hash(token)),
        mean_log_ratio,
    )


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _window_hashes(tokens: Column) -> Column:
    """Hash every sliding window by repeatedly doubling the number of words each hash covers."""

    def combine_hashes(hashes: Column, step: int) -> Column:
        return let(
            hashes,
            lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))),
        )

    hashes = hash_tokens(tokens)
    for level in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = combine_hashes(hashes, 1 << level)
    return F.slice(
        hashes, 1, F.greatest(F.size(tokens) - (REPEAT_WINDOW - 1), F.lit(0))
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, i - 1)["hash"],
                F.get(sorted_windows, i + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        window_size = F.lit(REPEAT_WINDOW)
        return _array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(F.get(starts, i + 1) - start, window_size),
            )
        )

    indexed_windows = F.transform(
        windows, lambda x, i: F.struct(x.alias("hash"), i.alias("start"))
    )
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        let(
            let(F.sort_array(indexed_windows), find_duplicate_starts),
            count_covered_words,
        )
    )


def _quality_metrics(text: Column, tokens: Column) -> Column:
    lines = F.filter(
        F.split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.array_join(tokens, "")),
        "n_symbols": F.size(regex_matches(text, SYMBOL_PATTERN)),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": let(_window_hashes(tokens), _count_repeated_words),
    }
    return F.struct(
        *[value.cast("long").alias(name) for name, value in metrics.items()]
    )


def evaluate_quality(
    docs: DataFrame, log_ratios: Sequence[float], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, ``base_failed``, ``score`` and ``kept`` columns without a shuffle.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain
    a word and duplicate an earlier line) and ``n_repeat_words``. ``base_failed`` flags documents
    that are too short or too repetitive. ``score`` is the mean of ``log_ratios`` over the text's
    n-grams, and ``kept`` flags documents that pass both checks. Null or empty text scores zero
    and fails.
    """
    text = F.col("text")

    def add_rule_check_and_score(fields: Column) -> Column:
        repetitive = (
            100 * fields["n_repeat_words"]
            > rules.max_repeat_percent * fields["n_words"]
        )
        failed = (fields["n_words"] < rules.min_words) | repetitive
        return fields.withField("base_failed", failed).withField(
            "score", _quality_score(text, log_ratios)
        )

    def add_kept_flag(fields: Column) -> Column:
        return fields.withField(
            "kept", ~fields["base_failed"] & (fields["score"] >= rules.min_score)
        )

    metrics = let(words(text), lambda tokens: _quality_metrics(text, tokens))
    return with_struct_fields(
        docs, let(let(metrics, add_rule_check_and_score), add_kept_flag)
    )
