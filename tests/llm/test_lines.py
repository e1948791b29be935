"""Check the edit-distance join against a brute-force comparison of all line pairs."""

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_and_check_rows,
    documents,
    edge_case_texts,
    count_by_columns,
    split_words,
)
from twinclock.llm import line_families, lines
from twinclock.llm.edit_distance import banded_distance
from twinclock.llm.lines import probe_layout, remove_duplicate_lines, find_similar_lines


def levenshtein(a: str, b: str, limit: int) -> int | None:
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
        if min(row) > limit:
            return None
    return row[-1] if row[-1] <= limit else None


def add_typos(line: str, rng: random.Random, edits: int) -> str:
    for _ in range(edits):
        pos = rng.randrange(len(line) + 1)
        removed, added = rng.choice([(1, 1), (0, 1), (1, 0)])
        line = line[:pos] + rng.choice("abé\U0001f600") * added + line[pos + removed :]
    return line


def make_documents_with_typos() -> list[tuple[int, str]]:
    # Synthetic lines with deliberate typos, at lengths where the segment layout changes.
    rng = random.Random(1)
    base_lines = [
        "".join(rng.choices("abcdé ", k=size)) for size in (3, 19, 21, 48, 54, 96)
    ]
    texts = [
        add_typos(rng.choice(base_lines), rng, rng.randrange(4)) for _ in range(240)
    ]
    texts += ["", " ", "", "\t"]
    rng.shuffle(texts)
    return [(100 - doc, "\n".join(texts[doc * 4 : doc * 4 + 4])) for doc in range(61)]


def brute_force_links(rows: list[tuple], edits: int) -> tuple[dict, list[tuple]]:
    first_seen = {}
    for doc_id, text in sorted(rows):
        for line_no, line in enumerate(text.split("\n")):
            if split_words(line):
                first_seen.setdefault(line, (doc_id, line_no))
    pairs = combinations([line for line in first_seen if len(line) >= 20], 2)
    distances = ((b, a, levenshtein(a, b, edits)) for a, b in pairs)
    return first_seen, [link for link in distances if link[2] is not None]


@settings(max_examples=2000, deadline=None)
@given(st.text("ab", max_size=10), st.text("abc", max_size=10), st.integers(0, 5))
def test_banded_distance_matches_full_levenshtein(a, b, limit):
    assert banded_distance(a, b, limit) == levenshtein(a, b, limit)


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_probes_match_a_segment_of_every_shorter_line_within_edit_distance(edits):
    def get_probes(line: str) -> list[tuple]:
        return [
            (n, line[start : start + size])
            for n, start, size in probe_layout(len(line), edits)
        ]

    rng = random.Random(edits)
    for _ in range(3000):
        line = "".join(rng.choices("cdefghijklmnop", k=rng.randrange(10, 140)))
        shorter, longer = sorted([line, add_typos(line, rng, edits)], key=len)
        assert set(get_probes(shorter)[: edits + 1]) & set(get_probes(longer))


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_each_line_links_to_earliest_match_when_buckets_are_subdivided(
    spark, monkeypatch, edits
):
    monkeypatch.setattr(lines, "_PAIRED_LINES", 3)
    monkeypatch.setattr(line_families, "HEADS", 16)
    rng = random.Random(edits)
    codes = ["".join(rng.choices("0123", k=rng.randint(3, 8))) for _ in range(80)]
    rows = make_documents_with_typos() + [
        (-n, f"Order {code} has shipped") for n, code in enumerate(codes)
    ]
    first_seen, links = brute_force_links(rows, edits)
    expected = {
        first_seen[later]: (*first_seen[earlier], distance)
        for later, earlier, distance in links[::-1]
    }
    assert len(expected) > 50
    actual = find_similar_lines(documents(spark, rows), edits).collect()
    assert sorted(actual) == sorted(
        location + link for location, link in expected.items()
    )


@pytest.mark.parametrize(
    "count, digits", [(100_000, 5), (20_000, 16)], ids=["alike", "unlike"]
)
def test_large_line_family_needs_few_distance_checks_per_line(
    spark, monkeypatch, count, digits
):
    distance_calls = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        line_families,
        "banded_distance",
        lambda *args: distance_calls.add(1) or banded_distance(*args),
    )
    number = F.col("id") if digits == 5 else F.pmod(F.xxhash64("id"), F.lit(10**digits))
    text = F.format_string(
        f"This page was viewed %0{digits}d times since it was created.", number
    )
    links_df = find_similar_lines(
        spark.range(count).select("id", text).toDF("doc_id", "text")
    )
    # Zeroing the two leading digits takes at most two edits, which bounds the earliest match.
    within_bound = F.col("earlier_doc_id") <= F.col("doc_id") % 1000
    expected_links = count - 1 if digits == 5 else 0
    assert links_df.agg(F.count("*"), F.count_if(within_bound)).first() == (
        expected_links,
        expected_links,
    )
    assert distance_calls.value < 30 * count


def test_removes_exact_and_near_duplicates_of_earlier_lines(spark):
    rows = make_documents_with_typos()
    first_seen, links = brute_force_links(rows, 2)
    expected = {}
    for doc_id, text in rows:
        kept_lines, removed_lines = [], []
        for line_no, line in enumerate(text.split("\n")):
            near_match_ids = [
                first_seen[earlier][0] for later, earlier, _ in links if later == line
            ]
            is_exact = first_seen.get(line, (doc_id, line_no)) != (doc_id, line_no)
            if is_exact or near_match_ids:
                origin = min([first_seen[line][0], *near_match_ids])
                removed_lines.append(
                    {"line_no": line_no, "exact": is_exact, "origin": origin}
                )
            else:
                kept_lines.append(line)
        expected[doc_id] = ("\n".join(kept_lines), removed_lines)
    actual = collect_and_check_rows(remove_duplicate_lines(documents(spark, rows)))
    assert {
        row["doc_id"]: (row["text"], row["removed_lines"]) for row in actual
    } == expected


def test_edge_case_rows_are_unchanged_except_for_duplicate_lines(spark):
    rows = edge_case_texts()
    long_text = dict(rows)[9009]
    rows += [(9100, f"new\n{long_text[:70_000]}?{long_text[70_000:-1]}\nOne\nnew")] * 2
    actual = collect_and_check_rows(remove_duplicate_lines(documents(spark, rows)))
    expected = [
        {"doc_id": doc_id, "text": "new" if doc_id == 9100 else text}
        for doc_id, text in rows
    ]
    assert count_by_columns(actual, "doc_id", "text") == count_by_columns(
        expected, "doc_id", "text"
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_and_check_rows(remove_duplicate_lines(documents(spark, []))) == []
