"""Tests for the trie against a reference that enumerates all prefixes. All chat turns are synthetic."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from twinclock.llm import centroids, trie
from twinclock.llm.centroids import sum_component_subtrees
from twinclock.llm.trie import build_trie, build_conversation_paths

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaf_counts, saved_chars = Counter(), Counter()
    for prefix, conv_ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            saved_chars[prefix[:depth]] += (
                (len(conv_ids) - 1) * len(prefix[-1][1]) if prefix else 0
            )

    def build_node_row(prefix: tuple, conv_ids: list[int]) -> tuple:
        terminal_ids = ",".join(
            str(n) for n in conv_ids if len(conversations[n]) == len(prefix)
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        totals = child_counts[prefix], leaf_counts[prefix], saved_chars[prefix]
        return (
            conv_ids[0],
            len(prefix),
            parent,
            len(conv_ids),
            *totals,
            sha256(terminal_ids.encode()).hexdigest(),
        )

    return Counter(
        build_node_row(prefix, conv_ids) for prefix, conv_ids in ids_by_prefix.items()
    )


def make_turns_df(spark, conversations: dict[int, list[tuple]]):
    rows = [
        (conv_id, i * 2, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, TURNS_SCHEMA)


def collect_node_counts(nodes_df) -> Counter:
    return Counter(map(tuple, nodes_df.drop("node", "parent").collect()))


def make_branching_conversations() -> dict[int, list[tuple]]:
    rng = random.Random(1)
    turns = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "é\U0001f600"),
        ("use", "rhi"),
    ]
    conversations = {
        n: rng.choices(turns, [5, 2, 1, 1], k=rng.randint(1, 6)) for n in range(-9, 90)
    }
    return conversations | {
        n: [turns[0], ("user", f"question {n}")] for n in range(100, 140)
    }


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.integers(1, 9), st.integers(-5, 5)),
        max_size=40,
    )
)
def test_component_subtree_sums_match_ancestor_traversal(shape):
    parents = {}
    loads = Counter()
    values = {}
    expected = Counter()
    for node, (parent_offset, weight, value) in enumerate([(0, 1, 1), *shape]):
        parents[node], values[node] = (
            node - 1 - parent_offset % node if node else None
        ), [value]
        while node is not None:
            loads[node] += weight
            expected[node] += value
            node = parents[node]
    assert sum_component_subtrees(0, parents, loads, values) == {
        node: [expected[node]] for node in parents
    }


@pytest.mark.parametrize("task_nodes", [12, 1024])
def test_trie_nodes_match_reference(spark, huge_spark, overlapped, task_nodes):
    def check(task_nodes: int) -> None:
        conversations = make_branching_conversations()
        turns_df = make_turns_df(
            spark if task_nodes > 12 else huge_spark, conversations
        )
        assert collect_node_counts(
            build_trie(turns_df, task_nodes=task_nodes)
        ) == reference_trie_nodes(conversations)

    overlapped(check)


def test_centroid_decomposition_halves_deep_trie_each_round(spark, monkeypatch):
    shared_turns = [("user", "again")] * 400
    conversations = {n: [*shared_turns[: 10 * n], ("user", "stop")] for n in range(41)}
    split_calls, original_split = [], centroids._split
    monkeypatch.setattr(
        centroids,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    nodes_df = build_trie(make_turns_df(spark, conversations), task_nodes=150)
    assert collect_node_counts(nodes_df) == reference_trie_nodes(conversations)
    assert 2 <= len(split_calls) <= 4


def test_hashes_ids_of_many_duplicate_conversations_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(trie, "_PIECE_IDS", 7)
    no_coalesce_spark = spark.newSession()
    no_coalesce_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    conversations = {n**3: [("user", "same")] for n in range(-100, 200)}
    assert collect_node_counts(
        build_trie(make_turns_df(no_coalesce_spark, conversations))
    ) == reference_trie_nodes(conversations)


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(spark):
    long_text = "word " * 200_000
    rows = [
        *[(1, None, None, None), (1, 0, "user", long_text), (1, 0, "user", long_text)],
        *[(2, -3, "", ""), (2, 5, "user", long_text + "!")],
        *[
            (3, 1, "b", "x"),
            (3, 1, "a", "y"),
            (4, 0, "a", "y"),
            (None, 0, "user", "nobody"),
        ],
    ]
    conflicting_columns = dict.fromkeys(
        ["depth", "node", "parent", "digest", "load", "top"], F.lit("own")
    )
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        conflicting_columns
    )
    extra_ids_df = spark.createDataFrame([(0,), (0,), (1,), (None,)], "conv_id long")
    nodes_df = build_trie(turns_df, extra_ids_df)
    assert collect_node_counts(nodes_df) == reference_trie_nodes(
        {
            0: [],
            1: [("", ""), ("user", long_text), ("user", long_text)],
            2: [("", ""), ("user", long_text + "!")],
            3: [("a", "y"), ("b", "x")],
            4: [("a", "y")],
        }
    )
    paths_per_node = Counter(
        row["node"]
        for row in build_conversation_paths(turns_df, extra_ids_df).collect()
    )
    assert paths_per_node == dict(nodes_df.select("node", "n_convs").collect())


def test_empty_input_returns_no_nodes(spark):
    assert build_trie(spark.createDataFrame([], TURNS_SCHEMA)).isEmpty()
