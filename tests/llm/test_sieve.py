"""Tests that the Bloom filter has no false negatives and a low false positive rate."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_and_check_rows,
    documents,
    edge_case_texts,
    get_query_plan,
)
from twinclock.llm.sieve import MAX_PAGES, apply_bloom_filter


@pytest.mark.parametrize(("keys_at_full_size", "strays"), [(8e6, 0.01), (30e6, 0.15)])
def test_filter_at_capacity_meets_error_bounds(spark, keys_at_full_size, strays):
    num_pages, num_unmatched = 256, 200_000
    num_keys = round(keys_at_full_size * num_pages / MAX_PAGES)
    filtered_df = apply_bloom_filter(
        spark.range(num_keys + num_unmatched),
        spark.range(num_keys),
        F.xxhash64("id"),
        num_pages,
    )
    counts = dict(filtered_df.groupBy(F.col("id") < num_keys).count().collect())
    # `strays` is the upper bound on the false positive rate.
    assert counts[True] == num_keys and counts[False] < strays * num_unmatched


def test_avoids_shuffle_when_auto_broadcast_is_disabled(spark, as_if_huge, capsys):
    plan = get_query_plan(
        apply_bloom_filter(spark.range(1000), spark.range(10), F.xxhash64("id")), capsys
    )
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1


def test_handles_edge_case_rows_and_empty_inputs(spark):
    docs_df = documents(spark, edge_case_texts()).withColumns(
        {"page": F.lit(1), "words": F.lit("own")}
    )
    keys_df = spark.createDataFrame([(9007,), (9007,), (None,)], "doc_id long")
    key_hash = F.xxhash64("doc_id")
    expected = [
        row for row in collect_and_check_rows(docs_df) if row["doc_id"] in (9007, None)
    ]
    assert (
        collect_and_check_rows(apply_bloom_filter(docs_df, keys_df, key_hash))
        == expected
    )
    assert apply_bloom_filter(docs_df, keys_df.limit(0), key_hash).isEmpty()
    assert apply_bloom_filter(docs_df.limit(0), keys_df, key_hash).isEmpty()
