"""Test that spaced-seed matching finds the same overlaps as a brute-force sliding-window search."""

import random
import re
from itertools import combinations, product
from operator import ne

import pytest

from tests.llm.corpus import (
    collect_and_check_rows,
    documents,
    edge_case_texts,
    generate_words,
)
from twinclock.llm import decontamination
from twinclock.llm.decontamination import OverlapConfig, find_contamination
from twinclock.llm.frames import materialize

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_overlaps(
    text: str, items: dict[int, list[str]], short_items: bool = False
) -> list[tuple]:
    """Compare every text window with every item window, assigning each match to the lowest item id."""
    tokens = tokenize(text)
    item_id_by_span = {}
    spans = []
    for item_id, item in sorted(items.items()):
        window_size = min(len(item), 13)
        max_mismatches = (len(item) >= 8) + (len(item) >= 13)
        starts = product(
            range(len(tokens) - window_size + 1), range(len(item) - window_size + 1)
        )
        for start, item_start in starts if (len(item) < 8) == short_items else ():
            if (
                sum(map(ne, tokens[start : start + window_size], item[item_start:]))
                <= max_mismatches
            ):
                item_id_by_span.setdefault((start, start + window_size), item_id)
        covered = {
            pos
            for span, matched_id in item_id_by_span.items()
            if matched_id == item_id
            for pos in range(*span)
        }
        starts = sorted(pos for pos in covered if pos - 1 not in covered)
        ends = sorted(pos + 1 for pos in covered if pos + 1 not in covered)
        spans += [(start, end, item_id) for start, end in zip(starts, ends)]
    return sorted(spans)


def assert_matches_brute_force(rows: list[dict], items: dict[int, list[str]]) -> None:
    for row in rows:
        for column, short_items in (("overlaps", False), ("mentions", True)):
            actual = [tuple(span.values()) for span in row[column]]
            assert actual == brute_force_overlaps(row["text"], items, short_items)
        assert row["contaminated"] is bool(row["overlaps"])


def make_benchmark_df(spark, items: dict[int, list[str]]):
    return spark.createDataFrame(
        [(item_id, " ".join(item)) for item_id, item in items.items()], BENCHMARK_SCHEMA
    )


@pytest.fixture
def comparisons(monkeypatch) -> list[int]:
    """Record the number of candidate passage pairs that each search verifies."""
    counts = []
    original_candidates = decontamination._candidates

    def spy_candidates(*args):
        pairs = materialize(original_candidates(*args))
        counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(decontamination, "_candidates", spy_candidates)
    return counts


def replace_words(words: list[str], positions) -> list[str]:
    return ["other" if pos in positions else word for pos, word in enumerate(words)]


def test_overlaps_match_brute_force(spark, either_scale):
    rng = random.Random(1)
    items = {
        1: generate_words(1, 40),
        2: generate_words(2, 13),
        3: generate_words(3, 8),
        4: generate_words(4, 7),
        5: generate_words(5, 30, 2),
    }
    items |= {
        6: generate_words(6, 9),
        7: generate_words(7, 11),
        8: generate_words(8, 1),
    }
    texts = [
        replace_words(items[2], positions) for positions in combinations(range(13), 2)
    ]
    texts += [replace_words(items[n], [pos]) for n in (3, 4, 6, 7) for pos in range(11)]
    texts += [generate_words(seed, 40, vocabulary=2) for seed in range(10, 25)]
    for seed in range(100, 220):
        item = rng.choice(list(items.values()))
        leaked_words = replace_words(item, rng.sample(range(40), rng.randrange(10)))
        leaked_words = leaked_words[seed % 4 // 2 : 45 - seed % 20]
        texts.append(
            generate_words(seed, seed % 3)
            + leaked_words
            + generate_words(-seed, seed % 5)
        )
    rows = enumerate(", ".join(words).upper() for words in texts)
    actual = collect_and_check_rows(
        find_contamination(documents(spark, rows), make_benchmark_df(spark, items))
    )
    assert len(actual) == len(texts)
    assert_matches_brute_force(actual, items)
    assert {span["item_id"] for row in actual for span in row["overlaps"]} == {
        1,
        2,
        3,
        5,
        6,
        7,
    }
    assert {span["item_id"] for row in actual for span in row["mentions"]} == {4, 8}


def test_common_prefix_does_not_cause_pairwise_verification(spark, comparisons):
    prefix = "which of the following is the best answer to".split()
    items = {n: prefix + generate_words(n, 8) for n in range(500)}
    texts = [
        generate_words(-n, 3) + prefix + generate_words(1000 + n, 6)
        for n in range(2000)
    ]
    texts += [replace_words(items[n], [9 + n % 4, n % 13]) for n in range(0, 500, 25)]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    actual = collect_and_check_rows(
        find_contamination(docs, make_benchmark_df(spark, items))
    )
    assert sorted(row["doc_id"] for row in actual if row["contaminated"]) == [
        *range(2000, 2020)
    ]
    assert_matches_brute_force([row for row in actual if row["doc_id"] >= 1990], items)
    assert comparisons[0] < len(texts)


def test_long_repetitive_text_is_verified_once(spark, comparisons):
    items = {
        n: generate_words(n, 5) + ["0"] * (8 + 5 * (n > 47)) + generate_words(-n, 5)
        for n in range(50)
    }
    docs = documents(spark, [(1, "0 " * 100_000)])
    (row,) = collect_and_check_rows(
        find_contamination(docs, make_benchmark_df(spark, items))
    )
    assert row["overlaps"] == [{"start": 0, "end": 100_000, "item_id": 48}]
    assert comparisons[0] <= 78 + 3 * 8


def test_handles_edge_case_documents_and_items(spark):
    rows = edge_case_texts()
    leaked_text = " ".join(generate_words(-1, 40))
    leaked_suffix = " ".join(generate_words(-2, 30_000)[-13:])
    items = [
        (7, leaked_text),
        (7, leaked_text),
        (8, leaked_text.upper()),
        (None, leaked_suffix),
        (1, None),
        (2, ""),
        (3, "One"),
    ]
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    actual = collect_and_check_rows(
        find_contamination(documents(spark, rows), benchmark)
    )
    assert len(actual) == len(rows)
    for row in actual:
        text = row["text"] or ""
        expected = [(0, 40, 7)] * (leaked_text in text) + [(29_987, 30_000, None)] * (
            leaked_suffix in text
        )
        assert [tuple(span.values()) for span in row["overlaps"]] == expected


def test_handles_empty_tables(spark):
    benchmark = spark.createDataFrame(
        [(1, " ".join(generate_words(1, 20)))], BENCHMARK_SCHEMA
    )
    assert (
        collect_and_check_rows(find_contamination(documents(spark, []), benchmark))
        == []
    )
    docs = documents(spark, benchmark.collect())
    (row,) = collect_and_check_rows(find_contamination(docs, benchmark.limit(0)))
    assert (row["overlaps"], row["contaminated"]) == ([], False)


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss substitutions"):
        OverlapConfig(masks=("111111",))
