"""Secret detection in text using regex patterns and sliding-window entropy."""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.llm.expressions import constant_array, index_array, let, regex_matches


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule that flags matches whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet whose runs are flagged if a window reaches ``min_entropy`` bits per character."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float

    def __post_init__(self) -> None:
        if not 0 < self.window < 128:
            raise ValueError(
                "a window holds 1 to 127 characters, since each count takes a byte"
            )


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# Random 24-character windows average 3.4 bits per character in hex and 4.2 in base64.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# Known false positives: harmless strings that can have high entropy.
ALLOWLIST_PATTERNS = (
    r"^[0-9]+$",
    r"^(?:[A-Z]?[a-z]{2,}+|[0-9]{1,4}+(?![A-Za-z0-9])|[/_-])++$",
    r"^[A-Za-z][a-z/_-]+$",
    r"^[A-Z/_-]+$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(?:256|384|512)-",
    r"(?i:example|placeholder|abcdefghij|0123456789)",
)

# Sums of c * log2(c) use fixed point so rounding error does not accumulate as the window slides.
_FIXED_POINT_SCALE = 1 << 30


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums in O(log n) passes. Appending to an array would be quadratic."""

    def add_shifted(sums: Column, level: Column) -> Column:
        step = F.pow(2, level).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - step), F.lit(0))
        )

    return let(
        numbers,
        lambda arr: F.aggregate(
            index_array(F.ceil(F.log2(F.size(arr)))), arr, add_shifted
        ),
    )


def _find_secret_spans(
    text: Column, pattern: str, order: int, kind: str, is_secret
) -> Column:
    """Return the spans of the pattern matches that satisfy ``is_secret``."""

    def compute_spans(matches: Column) -> Column:
        strides = F.zip_with(
            matches,
            F.split(text, pattern),
            lambda match, gap: F.length(gap) + match["length"],
        )

        def build_span(match: Column, end: Column) -> Column:
            fields = {
                "start": end - match["length"],
                "order": order,
                "kind": kind,
                "end": end,
            }
            span = F.struct(
                *[F.lit(value).alias(name) for name, value in fields.items()]
            )
            return F.when(match["secret"], span)

        spans = F.array_compact(F.zip_with(matches, _prefix_sums(strides), build_span))
        return F.when(F.array_contains(matches["secret"], True), spans).otherwise(
            F.array()
        )

    def classify_match(match: Column) -> Column:
        return F.struct(
            F.length(match).alias("length"), is_secret(match).alias("secret")
        )

    return let(F.transform(regex_matches(text, pattern), classify_match), compute_spans)


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy of any window in bits per character, or null if none fits.

    For character counts c, a window's entropy is log2(window) - sum(c * log2(c)) / window. Each
    step changes two counts, and so two terms of that sum. Counts are bytes, packed eight per long.
    """
    terms = [
        round(_FIXED_POINT_SCALE * count * math.log2(count or 1))
        for count in range(window + 2)
    ]
    term_deltas = constant_array(
        [after - before for before, after in zip(terms, terms[1:])], "long"
    )
    byte_units = constant_array([1 << 8 * byte for byte in range(8)], "long")

    def locate_counter(character: Column) -> Column:
        char_index = F.position(character, F.lit(alphabet)) - 1
        return F.struct(
            F.shiftright(char_index, 3).alias("word"),
            byte_units[char_index % 8].alias("one"),
        )

    def get_count(counts: Column, counter: Column) -> Column:
        return F.call_function("div", counts[counter["word"]], counter["one"]) % 256

    def get_increment(counter: Column, word_index: Column) -> Column:
        return F.when(counter["word"] == word_index, counter["one"]).otherwise(0)

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def compute_min_total(counters: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            incoming = counters[i]
            outgoing = F.get(counters, i - window)
            counts = acc["counts"]
            decrease = F.when(
                i >= window, term_deltas[get_count(counts, outgoing) - 1]
            ).otherwise(0)
            delta = F.when(incoming == outgoing, 0).otherwise(
                term_deltas[get_count(counts, incoming)] - decrease
            )
            return build_state(
                F.transform(
                    counts,
                    lambda word, j: word
                    + get_increment(incoming, j)
                    - get_increment(outgoing, j),
                ),
                acc["total"] + delta,
                F.when(i >= window, F.least(acc["least"], acc["total"])),
            )

        zero = F.lit(0).cast("long")
        zero_counts = constant_array([0] * math.ceil(len(alphabet) / 8), "long")
        initial = build_state(zero_counts, zero, F.lit(None).cast("long"))
        return F.aggregate(
            index_array(F.size(counters)),
            initial,
            slide_window,
            lambda acc: F.least(acc["least"], acc["total"]),
        )

    min_total = let(
        F.transform(F.split(candidate, ""), locate_counter), compute_min_total
    )
    return F.when(
        F.length(candidate) >= window,
        math.log2(window) - min_total / (_FIXED_POINT_SCALE * window),
    )


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) structs, without a shuffle.

    Offsets are zero-based code point positions with exclusive ends. Spans are sorted by start,
    then by rule order; spans of different kinds may overlap. Null or empty text has no spans.

    For each character class, a candidate is a maximal run of its alphabet at least one window long.
    The whole run is reported if any window reaches the entropy threshold, unless it contains a
    match for an ``allowed`` pattern. The allowlist never suppresses matches of ``patterns``.
    """
    allowlist_regex = "|".join(f"(?:{pattern})" for pattern in allowed) or "(?!)"

    def find_pattern_spans(order: int, rule: SecretPattern) -> Column:
        def is_secret(match: Column) -> Column:
            return (
                F.length(F.regexp_extract(match, rule.pattern, rule.group))
                >= rule.min_length
            )

        return _find_secret_spans(
            F.col("text"), rule.pattern, order, rule.kind, is_secret
        )

    def find_entropy_spans(order: int, char_class: CharacterClass) -> Column:
        def is_secret(match: Column) -> Column:
            is_high_entropy = (
                max_window_entropy(match, char_class.alphabet, char_class.window)
                >= char_class.min_entropy
            )
            return F.when(match.rlike(allowlist_regex), False).otherwise(
                is_high_entropy
            )

        run_pattern = f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
        return _find_secret_spans(
            F.col("text"), run_pattern, order, char_class.kind, is_secret
        )

    span_arrays = [
        find_pattern_spans(*indexed_rule) for indexed_rule in enumerate(patterns)
    ]
    span_arrays += [
        find_entropy_spans(*indexed_rule)
        for indexed_rule in enumerate(classes, len(patterns))
    ]
    spans = F.transform(
        F.sort_array(F.concat(*span_arrays)),
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    return docs.withColumn("secrets", spans)
