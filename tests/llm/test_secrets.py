"""Check secret spans against reference regular expressions and brute-force window entropy.

All credentials in this file are fake test data.
"""

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_and_check_rows,
    documents,
    edge_case_texts,
    get_query_plan,
)
from twinclock.llm.jobs import secret_scan
from twinclock.llm.secrets import CHARACTER_CLASSES, find_secrets, max_window_entropy

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RANDOM_KEY = "q7Zp2LmX9vRt4KbW8nYc3HdJ6sFg"


def entropy(text: str, window: int) -> float | None:
    window_counts = (
        Counter(text[i : i + window]) for i in range(len(text) - window + 1)
    )
    entropies = (
        -sum(n / window * math.log2(n / window) for n in counts.values())
        for counts in window_counts
    )
    return max(entropies, default=None)


def reference_secret_spans(text: str | None) -> list[dict]:
    rules = [
        ("assign", ASSIGNMENT_PATTERN, lambda match: len(match[2]) >= 6),
        ("access", "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        ("hex", "[0-9a-f]+", lambda match: len(match[0]) >= 24),
    ]
    for char_class in CHARACTER_CLASSES:
        rules.append(
            (
                char_class.kind,
                f"[{re.escape(char_class.alphabet)}]+",
                lambda match, char_class=char_class: (
                    entropy(match[0], char_class.window) or 0
                )
                >= char_class.min_entropy,
            )
        )
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, pattern, predicate in rules
        for match in re.finditer(pattern, text or "")
        if predicate(match)
    ]
    return sorted(spans, key=lambda span: span["start"])


def test_spans_match_reference(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "'",
        '"',
        " ",
        "  ",
        "=",
        ": ",
        "\n",
        "abc12",
    ]
    parts += [
        "AKIA",
        "TESTONLY00",
        "MADEUP",
        "0123abcd9e7f",
        "\U0001f600",
        "é",
        RANDOM_KEY,
        ".",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(150)]
    texts += [
        "token: token: abcdefgh",
        "AKIA" + "X" * 15,
        "AKIA" + "X" * 16,
        "f" * 23,
        "f" * 24,
    ]
    texts += ["\U0001f600 secret=abcdef; " * 5000]
    rows = [*enumerate(texts), *edge_case_texts()]
    actual = collect_and_check_rows(find_secrets(documents(spark, rows), allowed=()))
    assert len(actual) == len(rows)
    assert all(row["secrets"] == reference_secret_spans(row["text"]) for row in actual)
    assert len({span["kind"] for row in actual for span in row["secrets"]}) == 5


@pytest.mark.parametrize(
    "alphabet, window", [("ab", 1), ("abc", 127), (string.printable, 16)]
)
def test_sliding_window_entropy_matches_brute_force(spark, alphabet, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices(alphabet, k=size)) for size in (1, 15, 16, 17, 127, 900)
    ]
    df = spark.createDataFrame(
        [(text,) for text in [*texts, alphabet[-1] * 300]], "text string"
    )
    for text, actual in df.select(
        "text", max_window_entropy(F.col("text"), alphabet, window)
    ).collect():
        assert actual == pytest.approx(entropy(text, window), abs=1e-6)


def test_allowlist_suppresses_false_positives_but_not_pattern_matches(spark):
    false_positives = [
        "QuickBrownFoxJumpsOverTheLazyDog",
        "docs/quick-brown-fox/jumps_over/lazy-2026",
        "3f2b8c1d-9e4a-4c7b-a6d5-0e1f2a3b4c5d",
        f"{RANDOM_KEY}EXAMPLE",
        f"sha256-{RANDOM_KEY}",
    ]
    pattern_match_text = "password=example 31415926535897932384626433832795"
    long_text = f"{'aB' * 50_000} {'wordWord' * 50_000}"
    rows = enumerate(
        [" ".join(false_positives), f"key {RANDOM_KEY}.", pattern_match_text, long_text]
    )
    actual = collect_and_check_rows(find_secrets(documents(spark, rows)))
    kinds = [[span["kind"] for span in row["secrets"]] for row in actual]
    assert kinds == [[], ["entropy_base64"], ["assign", "hex"], []]


def test_report_hashes_pattern_matches_and_lists_all_spans(spark, tmp_path, capsys):
    rows = [(1, 'é token = "0123abcd9e7f456789fedcba"'), (2, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = secret_scan(spark, str(tmp_path))
    pattern_spans = "assign:2:35,hex:11:35"
    assert not re.search("Exchange|Python|Arrow", get_query_plan(report, capsys))
    assert sorted(report.collect()) == [
        (
            1,
            1,
            0,
            1,
            sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},entropy_hex:11:35",
            1,
        ),
        (2, 0, 0, 0, sha256().hexdigest(), "", 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_and_check_rows(find_secrets(documents(spark, []))) == []
