"""Tests for passage deduplication against a brute-force sliding window reference."""

import pickle
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_and_check_rows,
    documents,
    apply_word_edits,
    edge_case_texts,
    generate_words,
    split_words,
)
from twinclock.llm import holders
from twinclock.llm.automaton import build_automaton, matching_statistics
from twinclock.llm.substrings import ShardingConfig, remove_repeated_passages


def reference_removed_words(rows: list[tuple], window: int) -> list[set[int]]:
    def get_ngrams(text: str | None) -> list[tuple]:
        words = split_words(text)
        return list(zip(*[words[offset:] for offset in range(window)]))

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(text) if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    return [
        {
            pos
            for start, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
            for pos in range(start, start + window)
        }
        for doc_id, text in rows
    ]


def make_overlapping_texts() -> list[tuple]:
    """Build near-duplicates, shared excerpts, and two-word-vocabulary texts that overlap by chance."""
    passage = generate_words(1, 70)
    texts = [
        apply_word_edits(generate_words(2, 200), seed, seed % 12) for seed in range(30)
    ]
    texts += [
        generate_words(n, n % 20) + passage[n % 9 : 12 + n % 60] + generate_words(-n, 5)
        for n in range(10, 99)
    ]
    texts += [generate_words(seed, 60, vocabulary=2) for seed in range(60)]
    texts += [["again"] * count for count in (12, 13, 14, 300)] + [
        generate_words(7, 20) * 3
    ]
    random.Random(0).shuffle(texts)
    return [(doc_id, " \n".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize(
    "window, sharding",
    [
        (13, ShardingConfig()),
        (13, ShardingConfig(shard_words=100, broadcast_words=0, reader_words=200)),
        (5, ShardingConfig(shard_words=300, broadcast_words=3000)),
        (50, ShardingConfig(shard_words=300, broadcast_words=600)),
    ],
)
def test_removed_passages_match_reference(spark, overlapped, window, sharding):
    def check(window: int, sharding: ShardingConfig) -> None:
        rows = make_overlapping_texts() + edge_case_texts()
        expected = Counter()
        for (doc_id, text), removed in zip(rows, reference_removed_words(rows, window)):
            remaining_words = tuple(
                word for pos, word in enumerate(split_words(text)) if pos not in removed
            )
            starts = sorted(pos for pos in removed if pos - 1 not in removed)
            ends = sorted(pos + 1 for pos in removed if pos + 1 not in removed)
            expected[
                doc_id, remaining_words if removed else text, tuple(zip(starts, ends))
            ] += 1
        actual = Counter()
        for row in collect_and_check_rows(
            remove_repeated_passages(documents(spark, rows), window, sharding)
        ):
            spans = tuple((span["start"], span["end"]) for span in row["removed_spans"])
            actual[
                row["doc_id"],
                tuple(split_words(row["text"])) if spans else row["text"],
                spans,
            ] += 1
        assert actual == expected

    overlapped(check)


def test_detects_duplicate_window_missing_from_first_document_with_its_anchor(spark):
    words = generate_words(3, 13)
    partial_matches = [
        (
            offset * 40 + seed,
            " ".join(
                generate_words(seed, 5)
                + words[offset : offset + 8]
                + generate_words(-seed, 5)
            ),
        )
        for offset in range(6)
        for seed in range(10 + offset * 4, 14 + offset * 4)
    ]
    rows = [
        *partial_matches,
        (1000, " ".join(words)),
        (1001, "kept\n\n" + " ".join(words) + "\ttoo"),
    ]
    cleaned_df = remove_repeated_passages(documents(spark, rows))
    rows_by_id = {row["doc_id"]: row for row in collect_and_check_rows(cleaned_df)}
    assert [doc_id for doc_id, row in rows_by_id.items() if row["removed_spans"]] == [
        1001
    ]
    assert rows_by_id[1001]["text"] == "kept\n\ntoo"


def test_broadcasts_all_shards_in_bounded_batches(spark, monkeypatch):
    batches = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: batches.append(value) or original_broadcast(value),
    )
    rows = [(n, " ".join(generate_words(n % 60, 50))) for n in range(120)]
    sharding = ShardingConfig(shard_words=100, broadcast_words=1000)
    cleaned_rows = collect_and_check_rows(
        remove_repeated_passages(documents(spark, rows), 13, sharding)
    )
    assert sorted(row["doc_id"] for row in cleaned_rows if not row["text"]) == list(
        range(60, 120)
    )
    batch_doc_ids = [
        {n for shard in batch.values() for n in pickle.loads(shard)[3][1:]}
        for batch in batches
    ]
    assert len(batches) == 3 and max(map(len, batch_doc_ids)) < 30
    assert sorted(n for doc_ids in batch_doc_ids for n in doc_ids) == list(range(60))


def test_shared_hashes_match_naive_grouping(spark, monkeypatch):
    monkeypatch.setattr(holders, "_ROWS_AT_ONCE", 7)
    monkeypatch.setattr(holders, "_HASHES_PER_RANGE", 5)
    rng = random.Random(1)
    locations_by_hash = defaultdict(list)
    hash_pool = [
        -(2**63),
        2**63 - 1,
        *[rng.getrandbits(64) - 2**63 for _ in range(300)],
    ]
    rows = [
        (n % 70 - 9, 200 - n, [0, *rng.choices(hash_pool, k=3)]) for n in range(200)
    ]
    for *location, hashes in rows:
        for hash_value in hashes:
            locations_by_hash[hash_value].append(location)
    expected = [
        (hash_value, *min(locs))
        for hash_value, locs in locations_by_hash.items()
        if min(locs)[0] < max(locs)[0]
    ]
    actual = holders.find_shared_hashes(spark.createDataFrame(rows)).collect()
    assert sorted(actual) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_and_check_rows(remove_repeated_passages(documents(spark, []))) == []


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", max_size=9), max_size=5),
    st.text("abc", max_size=14),
    st.integers(0, 5),
)
def test_matching_statistics_returns_longest_matches_in_earlier_passages(
    passages, text, doc_id
):
    def longest_match_length(end: int) -> int:
        earlier_text = "|".join(passages[:doc_id])
        match_lengths = [
            n for n in range(end + 1) if text[end - n : end] in earlier_text
        ]
        return max(match_lengths, default=0)

    actual = matching_statistics(build_automaton(enumerate(passages)), text, doc_id)
    assert actual == [longest_match_length(end) for end in range(1, len(text) + 1)]
