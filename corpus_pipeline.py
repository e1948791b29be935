"""Pipeline from raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the output of the previous stage and the directory of the input
tables. Every stage except the last preserves its input columns and their values, even when an
operator outputs a column with the same name. Empty input produces empty output. Texts of any
length are evaluated in full and pass through the stages unmodified.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinclock.llm import jobs
from twinclock.llm.decontamination import find_contamination
from twinclock.llm.frames import materialize
from twinclock.llm.minhash import group_near_duplicates
from twinclock.llm.mixing import sample_mixture
from twinclock.llm.sharding import assign_shards


def _filter_documents(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame], *extra_columns: str
) -> DataFrame:
    """Apply ``filter_fn`` to the id, text and ``extra_columns``, then restore the input columns."""
    packed_df = docs.select(
        "doc_id", "text", *extra_columns, F.struct("*").alias("given")
    )
    exposed_columns = {"doc_id", "text", *extra_columns}
    columns = [
        name if name in exposed_columns else F.col("given")[name].alias(name)
        for name in docs.columns
    ]
    return filter_fn(packed_df).select(*columns)


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, null, repetitive or classified as low quality.

    The likelihood is normalized per n-gram, so long and short texts are scored on the same scale.
    Duplicate rows are either all kept or all dropped.
    """
    labels = jobs.read_table(spark, sf_dir, "labels")
    return _filter_documents(
        docs, lambda df: jobs.classify_with_labels(df, labels).where("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group. Texts without words are not grouped.

    All shingles are used, regardless of text length. Ties between rows with the same id and text
    are broken by keeping the row whose JSON serialization sorts first.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        kept_df = group_near_duplicates(df).where("kept")
        # When ids are unique, which is the common case, skip the extra shuffle of the texts.
        has_unique_ids = df.groupBy("doc_id").count().where("count > 1").isEmpty()
        first_row = F.min_by("given", F.to_json("given")).alias("given")
        return (
            kept_df
            if has_unique_ids
            else kept_df.groupBy("doc_id", "text").agg(first_row)
        )

    return _filter_documents(docs, deduplicate)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts never match.

    A single match anywhere in the text is enough. Duplicate rows are either all kept or all dropped.
    """
    benchmark = jobs.read_table(spark, sf_dir, "benchmark")
    is_clean = ~F.col("contaminated")
    return _filter_documents(
        docs, lambda df: find_contamination(df, benchmark).where(is_clean)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents that contain words to the target weights, using one epoch to avoid repeats.

    A null language or source forms its own group. Texts are never truncated, even if they exceed
    their quota. Duplicate rows tie in the seeded ordering and are either all kept or all dropped.
    """
    mixture = replace(jobs.MIXTURE, max_epochs=1)
    return _filter_documents(
        docs, lambda df: sample_mixture(jobs.with_domain(df), mixture), "lang", "source"
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot`` along a space-filling curve over language, source and size.

    These columns and ``curve_index`` overwrite input columns with the same names. Nulls map to the
    lowest cell, texts are never split across rows, and duplicate rows get consecutive positions.
    """
    return assign_shards(docs, jobs.SHARD_DIMENSIONS, jobs.SHARDS)


STAGES = [
    ("quality_rules", keep_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
