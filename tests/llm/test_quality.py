"""Check that quality metrics match a reference and the log-ratio score detects low-quality text."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_and_check_rows,
    documents,
    edge_case_texts,
    get_query_plan,
    generate_words,
    split_words,
)
from twinclock.llm.jobs import classify_with_labels, read_table
from twinclock.llm.quality import QualityRules, fit_log_ratios, evaluate_quality


def reference_quality_metrics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = list(zip(*[words[offset:] for offset in range(8)]))
    counts = Counter(windows)
    starts = [start for start, window in enumerate(windows) if counts[window] > 1]
    repeated_positions = {start + offset for start in starts for offset in range(8)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_metrics_match_reference(spark):
    repeated_phrase = generate_words(1, 9)
    texts = [
        generate_words(2, 19),
        generate_words(2, 20),
        ["a"] * 8,
        ["a"] * 9,
        generate_words(3, 300, vocabulary=2),
    ]
    texts += [
        repeated_phrase + generate_words(4, gap) + repeated_phrase for gap in (41, 42)
    ]
    rows = [*enumerate(map(" ".join, texts)), *edge_case_texts()]
    rows.append((50, "a <b> #1\n\n \nx|y\n \n\na <b> #1\r\na <b> #1\nx|y\n$%&*"))
    actual = collect_and_check_rows(evaluate_quality(documents(spark, rows), [0.0]))
    assert len(actual) == len(rows)
    for row in actual:
        assert reference_quality_metrics(row["text"]).items() <= row.items()
        assert row["kept"] is not row["base_failed"]
    assert [row["kept"] for row in actual[:7]] == [
        False,
        True,
        False,
        False,
        False,
        False,
        True,
    ]


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    def ngrams(text: str) -> list:
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return [*tokens, *zip(tokens, [*tokens[1:], None])]

    trusted = ["the cat sat.", "the dog sat"]
    raw = [*trusted, "BUY!! now!! the", "the cat"]
    trusted_counts, raw_counts = (
        Counter(ngram for text in corpus for ngram in ngrams(text))
        for corpus in (trusted, raw)
    )
    scale = trusted_counts.total() / raw_counts.total()
    docs = documents(spark, enumerate(raw))
    model = fit_log_ratios(
        docs.where("doc_id < 2"), docs, buckets=1 << 16, smoothing=0.5
    )
    actual = collect_and_check_rows(
        evaluate_quality(docs, model, QualityRules(min_words=1, min_score=0))
    )
    for row in actual:
        log_ratios = [
            math.log((trusted_counts[n] + 0.5) / (raw_counts[n] * scale + 0.5))
            for n in ngrams(row["text"])
        ]
        assert row["score"] == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=1e-4
        )
    assert [row["kept"] for row in actual[:3]] == [True, True, False]


def test_log_ratios_are_zero_without_trusted_text(spark):
    docs = documents(spark, edge_case_texts())
    empty_df = documents(spark, [])
    assert set(fit_log_ratios(empty_df, docs)) == {0.0}
    assert (
        collect_and_check_rows(
            evaluate_quality(empty_df, fit_log_ratios(empty_df, empty_df))
        )
        == []
    )


def test_classifier_predicts_held_out_labels(spark, recorded_larger):
    docs, labels = (
        read_table(spark, recorded_larger, name) for name in ("documents", "labels")
    )
    held_out = F.col("doc_id") % 2 == 0
    predictions_df = classify_with_labels(docs, labels.where(~held_out)).join(
        labels.where(held_out), "doc_id"
    )
    rows = predictions_df.select("quality", "kept", "base_failed").collect()
    confusion_matrix = Counter(
        (quality, kept) for quality, kept, failed in rows if not failed
    )
    assert confusion_matrix[1, True] > 100 and confusion_matrix[1, False] <= 1
    assert confusion_matrix[0, False] >= 5 * max(confusion_matrix[0, True], 1)


def test_evaluation_is_single_pass_without_shuffle_or_python_udfs(
    spark, recorded, capsys
):
    scored_df = evaluate_quality(read_table(spark, recorded, "documents"), [0.0])
    for df in (scored_df, scored_df.where("kept").select("doc_id", "text")):
        plan = get_query_plan(df, capsys)
        assert not re.search("Exchange|Python|Arrow|from_json", plan)
        assert plan.count(r"\p{L}\p{N}]+|") == 1
