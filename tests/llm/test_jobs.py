"""Test the jobs and the pipeline with their production settings."""

from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_near_duplicates, run, shard
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    collect_and_check_rows,
    documents,
    apply_word_edits,
    edge_case_texts,
    generate_words,
)
from twinclock.llm import __main__ as command_line
from twinclock.llm import jobs
from twinclock.llm.definitions import NEAR_DUPLICATES_SQL, SUBSTRING_DEDUP_SQL
from twinclock.llm.frames import materialize

REFERENCE_SQL = {
    "near_duplicates": NEAR_DUPLICATES_SQL,
    "substring_dedup": SUBSTRING_DEDUP_SQL,
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, recorded_larger, overlapped, name):
    actual = overlapped(
        lambda name: getattr(jobs, name)(spark, recorded_larger).toArrow()
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{recorded_larger}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(actual, connection.sql(REFERENCE_SQL[name]).to_arrow_table())


def test_cli_writes_job_output(spark, recorded, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["hilbert_shards", recorded, f"{tmp_path}/result"])
    sizes = Counter(pq.read_table(tmp_path / "result")["shard"].to_pylist())
    assert (
        sorted(sizes) == list(range(8))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


def write_side_tables(
    spark, data_dir, labels: list[tuple], benchmark_items: list[tuple]
) -> str:
    tables = {
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": (benchmark_items, "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_drops_injected_bad_rows_and_keeps_clean_documents(spark, tmp_path):
    benchmark_words = generate_words(-50, 20)
    texts = {doc_id: generate_words(doc_id, 200) for doc_id in range(100, 160)}
    texts[200] = [f"{word} $$$" for word in generate_words(200, 200)]
    texts[201] = apply_word_edits(texts[100], 1, 2)
    texts[202] = (
        generate_words(202, 100)
        + benchmark_words[:9]
        + ["other"]
        + benchmark_words[10:]
    )
    rows = [
        (n, " ".join(words), ("en", "de")[n % 2], f"src{n % 7}")
        for n, words in texts.items()
    ]
    labels = [(n, 1, 0) for n in range(100, 130)] + [(200, 0, 0), (None, None, None)]
    data_dir = write_side_tables(
        spark, tmp_path, labels, [(1, " ".join(benchmark_words))]
    )

    result_columns = [
        "kept",
        "score",
        "component_id",
        "contaminated",
        "domain",
        "epoch",
        "n_tokens",
    ]
    docs = documents(spark, rows + edge_case_texts()).withColumns(
        dict.fromkeys(result_columns, F.lit("own"))
    )
    columns = docs.columns
    stage_ids = [Counter(row[0] for row in rows + edge_case_texts())]
    for _, stage in STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        output_rows = collect_and_check_rows(docs)
        assert {row[name] for row in output_rows for name in result_columns} == {"own"}
        stage_ids.append(Counter(row["doc_id"] for row in output_rows))
    rejected, duplicates, contaminated, unsampled, lost_in_sharding = (
        a - b for a, b in zip(stage_ids, stage_ids[1:])
    )
    assert rejected == Counter([200, -5, None, *range(9001, 9007)])
    assert duplicates == Counter([201, 9007, 9008, 9008, 2**62])
    assert contaminated == Counter([202])
    assert (
        not lost_in_sharding
        and stage_ids[-1] + unsampled == stage_ids[3]
        and unsampled.total() < stage_ids[-1].total()
    )


def test_pipeline_returns_no_rows_for_empty_tables(spark, tmp_path):
    data_dir = write_side_tables(spark, tmp_path, [], [])
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    result = run(spark, data_dir)
    assert result.isEmpty() and {"shard", "slot"} < set(result.columns)


def test_deduplication_breaks_ties_independently_of_row_order(spark):
    rows = [
        (1, "same text", lang, source) for lang in ("fr", "de", "en") for source in "ba"
    ]
    (kept_row,) = collect_and_check_rows(
        drop_near_duplicates(spark, documents(spark, rows), "")
    )
    assert (kept_row["lang"], kept_row["source"]) == ("de", "a")


def test_sharding_overwrites_conflicting_input_columns(spark):
    conflicting_columns = dict.fromkeys(["shard", "slot", "curve_index"], F.lit("own"))
    docs = documents(spark, [(1, "x")]).withColumns(conflicting_columns)
    sharded_df = shard(spark, docs, "")
    (row,) = collect_and_check_rows(sharded_df)
    assert sharded_df.columns == docs.columns and (row["shard"], row["slot"]) == (0, 0)
