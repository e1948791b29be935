"""Jobs that run the corpus operators on a directory of tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinclock.llm.decontamination import find_contamination
from twinclock.llm.expressions import WORD_PATTERN, null_to_empty
from twinclock.llm.extraction import extract_main_text, fit_labeller
from twinclock.llm.frames import materialize_with_broadcast_hint, to_utf8_bytes
from twinclock.llm.hashing import digest_of_words
from twinclock.llm.lines import MIN_LENGTH, remove_duplicate_lines
from twinclock.llm.manifest import build_manifest, with_inclusion_proofs, write_manifest
from twinclock.llm.minhash import group_near_duplicates
from twinclock.llm.mixing import MixtureConfig, sample_mixture
from twinclock.llm.quality import fit_log_ratios, evaluate_quality
from twinclock.llm.secrets import SECRET_PATTERNS, find_secrets
from twinclock.llm.sharding import assign_shards
from twinclock.llm.sieve import apply_bloom_filter
from twinclock.llm.substrings import remove_repeated_passages
from twinclock.llm.tokens import count_tokens
from twinclock.llm.trie import build_trie
from twinclock.llm.warc import fetch_urls, write_archive
from twinclock.sources.scratch import create_scratch_folder

TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
NEAR_DUPLICATE_PERCENT = 85
SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "n_chars")

# The sources of the curated domains. All other sources are "web".
DOMAINS = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
}
MIXTURE = MixtureConfig(
    weights={
        "domain": {"web": 0.5, "books": 0.25, "news": 0.25},
        "lang": {"en": 3.0},
        "source": {},
    },
    share=0.8,
    max_epochs=2,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_domain(docs: DataFrame) -> DataFrame:
    cases = [
        F.when(F.col("source").isin(*sources), name)
        for name, sources in DOMAINS.items()
    ]
    return docs.withColumn("domain", F.coalesce(*cases, F.lit("web")))


def classify_with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Evaluate document quality, using those labelled good and non-toxic as the reference set."""
    trusted_ids = materialize_with_broadcast_hint(
        labels.where("quality = 1 AND toxic = 0").select("doc_id")
    )
    candidates = apply_bloom_filter(
        docs, trusted_ids, F.xxhash64(F.col("doc_id").cast("long"))
    )
    return evaluate_quality(
        docs, fit_log_ratios(candidates.join(trusted_ids, "doc_id", "left_semi"), docs)
    )


def _count(items: Column, condition=None) -> Column:
    return F.size(F.filter(items, condition) if condition else items).cast("long")


def _span_lengths(spans: str) -> Column:
    return F.transform(spans, lambda span: (span["end"] - span["start"]).cast("long"))


def source_mixture(
    spark: SparkSession, data_dir: str, mixture: MixtureConfig = MIXTURE
) -> DataFrame:
    """Sample the training mixture, returning one row per document for each epoch that uses it."""
    sampled = sample_mixture(
        with_domain(read_table(spark, data_dir, "documents")), mixture
    )
    return sampled.select("doc_id", *mixture.weights, "epoch", "n_tokens")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a hash of pattern matches."""
    secrets = F.col("secrets")
    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(secrets, lambda span: span["kind"].isin(*kinds))

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in pattern_kinds],
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
        (_count(secrets) - _count(filter_by_kind(*pattern_kinds))).alias("n_entropy"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens of each document. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return count_tokens(read_table(spark, data_dir, "documents"), model_file).select(
        "doc_id",
        F.length(to_utf8_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    docs = read_table(spark, data_dir, "documents")
    grouped = group_near_duplicates(docs, NEAR_DUPLICATE_PERCENT)
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents, with counts of matched benchmark items and the longest overlap."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        _count(F.array_distinct("overlaps.item_id")).alias("n_items"),
        F.coalesce(F.array_max(_span_lengths("overlaps")), F.lit(0)).alias(
            "longest_overlap"
        ),
        _count(F.array_distinct("mentions.item_id")).alias("n_short_items"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact and near-duplicate lines removed per document and hash the remaining text.

    ``n_short`` counts the lines that are too short for fuzzy matching and are only matched exactly.
    """
    lines = F.split(null_to_empty("text"), "\n")
    removed = F.col("removed_lines")
    n_short = _count(
        lines, lambda line: (F.length(line) < MIN_LENGTH) & line.rlike(WORD_PATTERN)
    )
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumns({"n_lines": _count(lines), "n_short": n_short})
    return remove_duplicate_lines(docs).select(
        "doc_id",
        "n_lines",
        "n_short",
        _count(removed).alias("n_removed"),
        _count(removed, lambda line: ~line["exact"]).alias("n_near"),
        F.sort_array(F.array_distinct(removed["origin"])).alias("origin_doc_ids"),
        F.sha2(to_utf8_bytes(), 256).alias("kept_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then look each URL up in the index and read its records back."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = out_dir or create_scratch_folder(spark)
    write_archive(pages, archive_dir)
    records = fetch_urls(pages, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its likelihood ratio and whether it is kept."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return classify_with_labels(docs, labels).select(
        "doc_id", *metrics, "base_failed", "kept", "score"
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by row count."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        *SHARD_DIMENSIONS,
        (F.length(to_utf8_bytes()).cast("long") + 1).alias("size"),
        F.crc32(to_utf8_bytes()).alias("text_crc32"),
    )
    return assign_shards(docs, SHARD_DIMENSIONS, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier document and hash the remaining text."""
    deduped = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    n_removed = F.aggregate(
        _span_lengths("removed_spans"), F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return deduped.withColumns(
        {"kept": digest_of_words(to_utf8_bytes()), "n_removed": n_removed}
    ).select(
        "doc_id",
        (F.col("kept.count") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.col("kept.sha256").alias("kept_sha256"),
    )


def merkle_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each document's leaf hash and its inclusion proof for the dataset's Merkle root."""
    manifest = build_manifest(read_table(spark, data_dir, "documents"))
    if out_dir:
        write_manifest(manifest, out_dir)
    return with_inclusion_proofs(manifest.leaves, manifest).select(
        "doc_id", "leaf", "subroot", "root", "proof"
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation prefix with its frequency and the savings from storing it once."""
    return build_trie(read_table(spark, data_dir, "conversations"))


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, dropping menus, notices, ads and comments."""
    pages = read_table(spark, data_dir, "pages")
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(pages, fit_labeller(pages)).select(
        "page_id", "url", "text", n_chars
    )
