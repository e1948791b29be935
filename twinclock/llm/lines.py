"""Exact and near-duplicate line detection using a partition-based edit distance join.

k edits cannot modify all k + 1 disjoint segments of a line. Each line is therefore indexed by its
segments and probes the index with the substrings that could match a shorter line's segments (Li et
al., "Pass-Join", VLDB 2012). Candidates are verified with a banded bit-vector algorithm (Hyyrö, "A
Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances", 2003). High-frequency
segments are handled by ``line_families``, which avoids enumerating pairs.
"""

from collections.abc import Iterator
from hashlib import md5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from twinclock.llm.edit_distance import (
    PARITY_COLUMNS,
    banded_distance,
    compute_parity_bitmaps,
    segment_shifts,
)
from twinclock.llm.expressions import index_array, let, null_to_empty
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
from twinclock.llm.line_families import find_earliest_links

LINE_KEY = [*DOCUMENT_KEY, "line_no"]
MIN_LENGTH = 20

# Round segment lengths down to this many significant bits so similar-length lines share a layout.
_LENGTH_BITS = 4
# Maximum number of lines in a segment bucket for pairwise comparison.
_PAIRED_LINES = 32


def probe_layout(length: int, edits: int) -> list[tuple[int, int, int]]:
    """Return (segment number, start, size) for each probe, with the line's own segments first."""
    layout = {}
    for length_diff in range(edits + 1):
        size = (length - length_diff) // (edits + 1)
        dropped_bits = max(size.bit_length() - _LENGTH_BITS, 0)
        size = size >> dropped_bits << dropped_bits
        for segment_no, shift in segment_shifts(length_diff, edits):
            layout[segment_no, segment_no * size + shift, size] = None
    return list(layout)


def _distinct_lines(docs: DataFrame, edits: int, min_length: int) -> DataFrame:
    """Return each distinct non-blank line's first occurrence and join metadata, without text."""

    def extract_line_features(rows: Iterator[tuple]) -> Iterator[tuple]:
        layouts = {length: [] for length in range(min_length)}
        for doc_id, text_hash, text in rows:
            for line_no, (raw, parity) in enumerate(
                zip(text.split(b"\n"), compute_parity_bitmaps(text))
            ):
                if not raw.strip():
                    continue
                line = raw.decode(errors="replace")
                if len(line) not in layouts:
                    layouts[len(line)] = probe_layout(len(line), edits)
                probes = [
                    xxh3_64_intdigest(line[start : start + size].encode(), segment_no)
                    >> 1
                    for segment_no, start, size in layouts[len(line)]
                ]
                yield md5(raw).digest(), doc_id, text_hash, line_no, len(
                    line
                ), *parity, probes

    line_features = map_rows(
        select_with_document_key(docs, text=to_utf8_bytes()),
        extract_line_features,
        "digest binary, doc_id long, text_hash long, line_no int, length int, characters long,"
        " pairs long, probes array<long>",
    )
    first_occurrence = F.min(F.struct(*LINE_KEY, "length", *PARITY_COLUMNS, "probes"))
    return (
        line_features.groupBy("digest")
        .agg(first_occurrence.alias("first"), F.count("*").alias("copies"))
        .select(
            "digest", "copies", "first.*", F.monotonically_increasing_id().alias("line")
        )
    )


def _line_occurrences(docs: DataFrame) -> DataFrame:
    texts = select_with_document_key(docs, text=null_to_empty("text"))
    lines = texts.select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    )
    return lines.withColumn("digest", F.unhex(F.md5("text")))


def _explode_bucket_keys(lines: DataFrame, keys: Column) -> DataFrame:
    return lines.select(
        "length", "line", *PARITY_COLUMNS, F.explode(keys).alias("bucket")
    )


def _candidates(probes: DataFrame, index: DataFrame, edits: int) -> DataFrame:
    a, b = F.col("a"), F.col("b")
    length_diff = a["length"] - b["length"]
    is_candidate = length_diff.between(0, edits)
    for bitmap, flips_per_edit in PARITY_COLUMNS.items():
        is_candidate &= (
            F.bit_count(a[bitmap].bitwiseXOR(b[bitmap]))
            <= flips_per_edit * edits - length_diff
        )
    line = F.struct("length", "line", *PARITY_COLUMNS)
    pairs = probes.withColumn("a", line).join(
        index.select("bucket", line.alias("b")), "bucket"
    )
    return (
        pairs.where(is_candidate & (a > b))
        .select(a["line"], b["line"])
        .toDF("a_line", "b_line")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, edits: int
) -> DataFrame:
    def verify(rows: Iterator[tuple]) -> Iterator[tuple]:
        for later, earlier, a, b in rows:
            if (distance := banded_distance(a, b, edits)) is not None:
                yield later, earlier, distance

    for side in ("a", "b"):
        pairs = pairs.join(
            texts.toDF(f"{side}_line", side, f"{side}_text"), f"{side}_line"
        )
    position_type = texts.schema["place"].dataType.simpleString()
    ordered_pairs = pairs.select(
        F.greatest("a", "b"), F.least("a", "b"), "a_text", "b_text"
    )
    return map_rows(
        ordered_pairs,
        verify,
        f"place {position_type}, earlier {position_type}, distance int",
    )


def _deduplicate_buckets(members: DataFrame) -> DataFrame:
    """Keep one bucket per member set, since lines differing in one segment share all the others."""
    signature = F.array(
        *[F.bit_xor(F.xxhash64("line", F.lit(salt))) for salt in range(2)]
    )
    signatures = members.groupBy("bucket").agg(signature.alias("signature"))
    unique_buckets = materialize_with_broadcast_hint(
        signatures.groupBy("signature").agg(F.min("bucket").alias("bucket"))
    )
    return members.join(unique_buckets, "bucket", "left_semi")


def _find_similar_line_links(
    docs: DataFrame, lines: DataFrame, edits: int
) -> DataFrame:
    """Link each line's ``place`` to some similar ``earlier`` lines, always including the first."""
    probes = _explode_bucket_keys(lines, F.col("probes"))
    index = _explode_bucket_keys(lines, F.slice("probes", 1, edits + 1))
    hot_buckets = materialize_with_broadcast_hint(
        index.groupBy("bucket").count().where(F.col("count") > _PAIRED_LINES)
    )
    pairs = materialize(
        _candidates(
            probes, index.join(hot_buckets, "bucket", "left_anti"), edits
        ).distinct()
    )
    hot_members = materialize(
        probes.join(hot_buckets, "bucket", "left_semi").distinct()
    )
    candidate_ids = hot_members.select("line").union(
        pairs.select(F.explode(F.array("a_line", "b_line")))
    )
    candidate_keys = materialize_with_broadcast_hint(
        lines.join(candidate_ids.distinct(), "line", "left_semi").select(
            *LINE_KEY, "line"
        )
    )
    texts = materialize(
        _line_occurrences(docs)
        .join(candidate_keys, LINE_KEY)
        .dropDuplicates(["line"])
        .select("line", F.struct(*LINE_KEY, "digest").alias("place"), "text")
    )
    hot_bucket_links = find_earliest_links(
        _deduplicate_buckets(hot_members).join(texts, "line"), edits
    )
    return _verify_candidate_pairs(pairs, texts, edits).unionByName(hot_bucket_links)


def _filter_comparable_docs(docs: DataFrame, edits: int, min_length: int) -> DataFrame:
    if not 0 <= 2 * edits < min_length:
        raise ValueError("min_length must be more than twice the number of edits")
    return docs.where(F.col("doc_id").isNotNull())


def find_similar_lines(
    docs: DataFrame, edits: int = 2, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Match each line to the earliest preceding line within edit distance ``edits``.

    Only lines of at least ``min_length`` characters are compared. A cluster of n similar lines
    yields fewer than n rows. Lines are identified by their first occurrence: ``doc_id`` and
    ``line_no`` for the later line, ``earlier_doc_id`` and ``earlier_line_no`` for its match. The
    last column is their edit ``distance``.
    """
    valid_docs = _filter_comparable_docs(docs, edits, min_length)
    links = _find_similar_line_links(
        valid_docs, materialize(_distinct_lines(valid_docs, edits, min_length)), edits
    )
    earliest_links = links.groupBy("place").agg(
        F.min(F.struct("earlier", "distance")).alias("link")
    )
    return earliest_links.select(
        "place.doc_id",
        "place.line_no",
        F.col("link.earlier.doc_id").alias("earlier_doc_id"),
        F.col("link.earlier.line_no").alias("earlier_line_no"),
        "link.distance",
    )


def _find_lines_to_remove(docs: DataFrame, edits: int, min_length: int) -> DataFrame:
    lines = materialize(_distinct_lines(docs, edits, min_length))
    near_duplicates = _find_similar_line_links(docs, lines, edits).groupBy(
        F.col("place.digest").alias("digest")
    )
    near_duplicates = materialize(
        near_duplicates.agg(F.min("earlier.doc_id").alias("origin"))
    )
    duplicates = materialize(
        lines.join(near_duplicates, "digest", "left")
        .where("copies > 1 OR origin IS NOT NULL")
        .select("digest", "origin", F.struct(*LINE_KEY).alias("first"))
    )
    is_exact_duplicate = F.struct(*LINE_KEY) != F.col("first")
    removal = F.struct(
        "line_no",
        is_exact_duplicate.alias("exact"),
        F.coalesce("origin", "first.doc_id").alias("origin"),
    )
    return (
        _line_occurrences(docs)
        .join(duplicates, "digest")
        .where(is_exact_duplicate | F.col("origin").isNotNull())
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set(removal)).alias("removed"))
    )


def remove_duplicate_lines(
    docs: DataFrame, edits: int = 2, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove exact and near-duplicate lines from ``text`` and add ``removed_lines``.

    Lines are split on "\\n" and ordered by ``doc_id`` and position. A line is removed if an earlier
    line is identical, or is within ``edits`` character edits and both have at least ``min_length``
    characters. Comparisons use the original input, including lines that are themselves removed.
    ``removed_lines`` records each removed line's ``line_no``, whether it is an ``exact`` duplicate,
    and its ``origin``: the first document with an identical or similar line.

    Blank lines, null texts and documents with a null id are left unchanged. Duplicate rows are not
    deduplicated against each other; different texts with the same id are ordered by hash.
    """
    valid_docs = _filter_comparable_docs(docs, edits, min_length)
    removals = materialize_result(_find_lines_to_remove, valid_docs, edits, min_length)

    def build_output_columns(match: Column) -> dict[str, Column]:
        def drop_removed_lines(lines: Column) -> Column:
            retained_indices = F.array_except(
                index_array(F.size(lines)), match["removed"]["line_no"]
            )
            return F.array_join(
                F.transform(retained_indices, lambda line_no: lines[line_no]), "\n"
            )

        deduplicated_text = let(F.split("text", "\n"), drop_removed_lines)
        return {
            "text": F.when(match.isNull(), F.col("text")).otherwise(deduplicated_text),
            "removed_lines": F.coalesce(match["removed"], F.array()),
        }

    return with_lookup_columns(
        docs, removals, document_key_exprs(), build_output_columns
    )
