"""Check logs, roots and proofs against reference Merkle trees built level by level in memory."""

from collections import Counter
from dataclasses import replace
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, edge_case_texts
from twinclock.llm import append_log
from twinclock.llm.append_log import iter_postorder_nodes
from twinclock.llm.manifest import (
    MANIFEST_COLUMNS,
    build_manifest,
    compare_manifests,
    extend_manifest,
    with_inclusion_proofs,
    read_manifest,
    verify_rows,
    write_manifest,
)


def sha256_concat(*texts: str | None) -> str:
    return sha256("".join(filter(None, texts)).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = [row[name] for name in MANIFEST_COLUMNS]
    return sha256_concat(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        ]
    )


def build_merkle_levels(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(children := levels[-1]) > 1:
        levels.append(
            [sha256_concat(*children[i : i + 2]) for i in range(0, len(children), 2)]
        )
    return levels


def postorder(levels: list[list[str]], index: int = 0) -> list[str]:
    if not levels or index >= len(levels[-1]):
        return []
    return (
        postorder(levels[:-1], 2 * index)
        + postorder(levels[:-1], 2 * index + 1)
        + [levels[-1][index]]
    )


def get_proof_path(levels: list[list[str]], index: int) -> list[tuple]:
    steps = []
    for level in levels[:-1]:
        sibling = level[index ^ 1] if index ^ 1 < len(level) else None
        steps.append((sibling, None) if index % 2 else (None, sibling))
        index //= 2
    return steps


def reference_proofs(rows: list[dict]) -> list[dict]:
    """Return each row with its leaf hash, subroot, root and inclusion proof."""

    def sort_key(row: dict) -> tuple:
        lang, doc_id = row["lang"], row["doc_id"]
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id,
            leaf_of(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row["lang"])
    ]
    trees = [build_merkle_levels(list(map(leaf_of, group))) for group in groups]
    top_tree = build_merkle_levels([tree[-1][0] for tree in trees])
    return [
        row
        | {"leaf": tree[0][leaf_index], "subroot": tree[-1][0], "root": top_tree[-1][0]}
        | {
            "proof": (
                *get_proof_path(tree, leaf_index),
                *get_proof_path(top_tree, group_index),
            )
        }
        for group_index, (group, tree) in enumerate(zip(groups, trees))
        for leaf_index, row in enumerate(group)
    ]


def count_proof_rows(rows: list[dict]) -> Counter:
    def normalize_proof(proof) -> tuple:
        return tuple(
            tuple(step.values()) if isinstance(step, dict) else step for step in proof
        )

    columns = ("doc_id", "leaf", "subroot", "root")
    return Counter(
        (*[row[name] for name in columns], normalize_proof(row["proof"]))
        for row in rows
    )


def make_mixed_rows() -> list[tuple]:
    sizes = {"en": 131, "": 1, "é": 2, "z": 64, "\U0001f600": 5, "￿": 17}
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    return [
        (n * 37 % 1000, f"text {n}", lang, "s") for n, lang in enumerate(langs)
    ] + edge_case_texts()


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, make_mixed_rows())


@pytest.fixture(scope="module")
def manifest(docs):
    return build_manifest(docs, block_bits=3)


def test_nodes_are_emitted_in_postorder_for_any_tree_size():
    for size in range(1, 70):
        levels = build_merkle_levels([sha256_concat(str(n)) for n in range(size)])
        nodes = list(iter_postorder_nodes(levels[0], len(levels) - 1))
        assert [digest for _, _, digest in nodes] == postorder(levels)
        positions = [2 * leaf - leaf.bit_count() + level for level, leaf, _ in nodes]
        assert positions == list(range(len(nodes)))


@pytest.mark.parametrize("block_bits", [2, 7])
def test_inclusion_proofs_match_reference(spark, huge_spark, overlapped, block_bits):
    def check(block_bits: int) -> None:
        docs = documents(spark if block_bits > 2 else huge_spark, make_mixed_rows())
        built_manifest = build_manifest(docs, block_bits=block_bits)
        actual = (
            with_inclusion_proofs(built_manifest.leaves, built_manifest)
            .toArrow()
            .to_pylist()
        )
        assert count_proof_rows(actual) == count_proof_rows(
            reference_proofs(docs.toArrow().to_pylist())
        )

    overlapped(check)


def assert_log_in_postorder(manifest) -> None:
    leaves = sorted(manifest.leaves.select("tree", "index", "leaf").collect())
    expected_log = []
    for tree, tree_leaves in groupby(leaves, lambda row: row["tree"]):
        nodes = postorder(build_merkle_levels([row["leaf"] for row in tree_leaves]))
        expected_log += [
            (tree, position, digest) for position, digest in enumerate(nodes)
        ]
    assert sorted(manifest.lower.log().collect()) == expected_log


def test_distributed_log_matches_sequential_log(manifest):
    assert_log_in_postorder(manifest)
    assert (
        max(tier.agg(F.max("inputs")).first()[0] for tier in manifest.lower.tiers) == 8
    )


def test_stored_manifest_verifies_only_unchanged_rows(spark, docs, manifest, tmp_path):
    write_manifest(manifest, str(tmp_path))
    # Deliberately tampered rows, covering a changed text, null value, group and ID.
    tampered_rows = [
        (37, "text 1 ", "en", "s"),
        (-5, ""),
        (9003, "One", "en"),
        (9007, "neither of its rows"),
        (-77, "unknown"),
    ]
    input_df = docs.unionByName(documents(spark, tampered_rows))
    actual = verify_rows(input_df, read_manifest(spark, str(tmp_path))).collect()
    expected = [(row[0], True) for row in make_mixed_rows()] + [
        (row[0], False) for row in tampered_rows
    ]
    assert Counter((row["doc_id"], row["verified"]) for row in actual) == Counter(
        expected
    )
    assert [row["doc_id"] for row in actual if row["root"] != manifest.root] == [-77]


def test_single_leaf_is_the_root_and_empty_manifest_has_no_root(spark):
    single_row_df = documents(spark, [(1, "x")])
    (row,) = verify_rows(single_row_df, build_manifest(single_row_df)).collect()
    assert row["leaf"] == row["root"] == row["folded_root"] and row["proof"] == []
    empty_manifest = build_manifest(documents(spark, []))
    assert (
        empty_manifest.root is None
        and with_inclusion_proofs(empty_manifest.leaves, empty_manifest).isEmpty()
    )
    assert [
        row["verified"] for row in verify_rows(single_row_df, empty_manifest).collect()
    ] == [False]


ADDED_ROW_CASES = {
    "at the end": [
        (20_000 + n, f"new {n}", ("en", "z", "é")[n % 3], "s") for n in range(200)
    ],
    "anywhere": [
        (500, "amid", "en", "s"),
        (-9, "first", "z", "s"),
        (1, "x", "de"),
        *edge_case_texts(),
    ],
    "nothing": [],
}


@pytest.mark.parametrize("gain", ADDED_ROW_CASES)
def test_extended_manifest_matches_full_rebuild(
    spark, docs, manifest, overlapped, gain
):
    def check(gain: str) -> None:
        added_df = documents(spark, ADDED_ROW_CASES[gain])
        extended = extend_manifest(manifest, added_df)
        actual = with_inclusion_proofs(extended.leaves, extended).toArrow().to_pylist()
        assert count_proof_rows(actual) == count_proof_rows(
            reference_proofs(docs.union(added_df).toArrow().to_pylist())
        )
        assert_log_in_postorder(extended)

    overlapped(check)


def test_append_recomputes_only_rightmost_blocks(spark, monkeypatch):
    rows = [(n, f"text {n}", "en", "s") for n in range(140)]
    base_manifest = build_manifest(documents(spark, []), block_bits=3)
    input_counts = []
    original_runs = append_log._runs

    def spy_runs(nodes, *args):
        input_counts.append(nodes.count())
        return original_runs(nodes, *args)

    base_manifest = extend_manifest(base_manifest, documents(spark, rows[:139]))
    monkeypatch.setattr(append_log, "_runs", spy_runs)
    extended = extend_manifest(base_manifest, documents(spark, rows[139:]))
    assert (
        extended.root
        == reference_proofs(documents(spark, rows).toArrow().to_pylist())[0]["root"]
    )
    assert input_counts == [4, 2, 3, 1]


def test_manifest_diff_reports_exactly_the_changed_rows(spark, docs, manifest):
    rows = make_mixed_rows()
    rows[3], rows[140] = (rows[3][0], "edited", "en", "s"), (
        *rows[140][:2],
        "moved",
        "s",
    )
    rows += [rows[100], (None, "one more without an id"), (30_000, "new", "z", "s")]
    del rows[120]
    updated_df = documents(spark, rows)
    old, new = (
        Counter((row["doc_id"], leaf_of(row)) for row in df.toArrow().to_pylist())
        for df in (docs, updated_df)
    )
    added, removed = (
        Counter(key for key, _ in diff.elements()) for diff in (new - old, old - new)
    )
    actual = compare_manifests(
        manifest, build_manifest(updated_df, block_bits=3)
    ).collect()
    expected = {key: (added[key], removed[key]) for key in added | removed}
    assert {row["doc_id"]: row[2:] for row in actual} == expected
    assert Counter(row["change"] for row in actual) == {
        "added": 3,
        "altered": 2,
        "removed": 1,
    }
    assert compare_manifests(manifest, manifest).isEmpty()
    with pytest.raises(ValueError, match="groups or columns"):
        compare_manifests(manifest, replace(manifest, columns=["text"]))
