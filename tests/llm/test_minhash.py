"""Check near-duplicate groups against a brute-force comparison of all document pairs."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpus import (
    collect_and_check_rows,
    documents,
    apply_word_edits,
    edge_case_texts,
    generate_words,
    count_by_columns,
    split_words,
)
from twinclock.llm import set_links
from twinclock.llm.components import connected_components
from twinclock.llm.minhash import LshConfig, group_near_duplicates


def find_component_roots(edges) -> dict:
    parent = {}

    def find(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in list(parent)}


def shingles(text: str | None) -> set:
    words = split_words((text or "").encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_near_duplicates(rows: list[tuple], percent: int) -> Counter:
    shingle_sets = [shingles(text) for _, text in rows]
    nodes = [
        (doc_id, i)
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[i]
    ]

    def meets_jaccard_threshold(a: set, b: set) -> bool:
        n_shared = len(a & b)
        return 100 * n_shared >= percent * (len(a) + len(b) - n_shared)

    roots = find_component_roots(
        (a, b)
        for a, b in combinations(nodes, 2)
        if meets_jaccard_threshold(shingle_sets[a[1]], shingle_sets[b[1]])
    )
    components = [
        roots.get((doc_id, i), (doc_id,))[0] for i, (doc_id, _) in enumerate(rows)
    ]
    return Counter(
        (doc_id, len(shingle_set), component, doc_id == component)
        for (doc_id, _), shingle_set, component in zip(rows, shingle_sets, components)
    )


def make_near_duplicate_clusters() -> list[tuple]:
    """Build variants above and below the threshold, a chain of edits, and texts sharing a passage."""
    base = generate_words(1, 150)
    passage = generate_words(2, 80)
    chain = [generate_words(3, 200)]
    texts = [apply_word_edits(base, seed, seed % 5) for seed in range(150)]
    texts += [base[: 150 - n_trimmed] for n_trimmed in range(0, 90, 7)]
    texts += [passage + generate_words(seed, seed % 30) for seed in range(100, 170)]
    texts += [
        apply_word_edits(generate_words(seed // 3, 120), seed, seed % 4)
        for seed in range(600, 720)
    ]
    for seed in range(25):
        chain.append(apply_word_edits(chain[-1], seed, 2))
    texts += chain
    random.Random(0).shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize("percent, crowded", [(85, 32), (80, 1), (80, 10**6)])
def test_groups_match_brute_force(spark, overlapped, monkeypatch, percent, crowded):
    def check(percent: int, crowded: int) -> None:
        rows = make_near_duplicate_clusters() + edge_case_texts()
        docs = documents(spark, rows)
        lsh_config = LshConfig(crowded=crowded)
        actual = collect_and_check_rows(
            group_near_duplicates(docs, percent, banding=lsh_config)
        )
        expected = brute_force_near_duplicates(rows, percent)
        assert (
            count_by_columns(actual, "doc_id", "n_shingles", "component_id", "kept")
            == expected
        )
        assert 100 < sum(row["kept"] for row in actual) < len(rows) - 100

    # Lower the limit so one cluster's common shingles are ranked partly in tasks, partly by a join.
    monkeypatch.setattr(set_links, "_COMMON_ITEMS", 135)
    overlapped(check)


def test_similarity_threshold_is_inclusive(spark):
    first, second = (generate_words(seed, 104, vocabulary=10**9) for seed in (5, 6))
    rows = enumerate(map(" ".join, [first, first[:89], second, second[:88]]))
    actual = collect_and_check_rows(
        group_near_duplicates(documents(spark, rows), percent=85)
    )
    expected = {(0, 100, 0), (1, 85, 0), (2, 100, 2), (3, 84, 3)}
    assert (
        set(count_by_columns(actual, "doc_id", "n_shingles", "component_id"))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_and_check_rows(group_near_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85, 1.0])
def test_collection_size_meets_false_negative_bound(similarity):
    lsh_config = LshConfig()
    one_side_miss_prob = (
        1 - similarity**lsh_config.half
    ) ** lsh_config.collection_size(similarity)
    assert 1 - (1 - one_side_miss_prob) ** 2 <= lsh_config.miss


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *[(999, leaf) for leaf in range(500, 700)]]
    edges += [tuple(rng.sample(range(1000, 1300), 2)) for _ in range(170)]
    actual = connected_components(
        spark.createDataFrame(edges * 2, "x long, y long")
    ).collect()
    assert sorted(actual) == sorted(
        pair for pair in find_component_roots(edges).items() if pair[0] != pair[1]
    )
