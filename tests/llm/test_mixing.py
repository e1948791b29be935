"""Test hierarchical token budget allocation and per-leaf sampling in epoch order."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_and_check_rows,
    documents,
    edge_case_texts,
    count_by_columns,
    split_words,
)
from twinclock.llm.mixing import MixtureConfig, sample_mixture, plan_mixture

WEIGHTS = {"lang": {"en": 3, "xx": 0}, "source": {"a": 2, "b": 0.5}}


def leaves(spark, token_counts: dict[tuple, int]):
    rows = [
        (n, "w " * size, *path) for n, (path, size) in enumerate(token_counts.items())
    ]
    return documents(spark, rows)


def reference_quotas(
    budget: Fraction,
    token_counts: dict[tuple, int],
    weights: dict = WEIGHTS,
    depth: int = 0,
) -> dict[tuple, Fraction]:
    """Compute exact quotas by repeatedly redistributing exhausted branches' shortfall to siblings."""
    if depth == len(weights):
        return dict.fromkeys(token_counts, budget)
    branches, quotas = defaultdict(dict), {}
    for path, available in token_counts.items():
        branches[path[depth]][path] = available
    active_weights = {
        name: Fraction(list(weights.values())[depth].get(name, 1)) for name in branches
    }
    while active_weights:
        shares = {
            name: budget * weight / sum(active_weights.values())
            for name, weight in active_weights.items()
        }
        available = {name: sum(branches[name].values()) for name in active_weights}
        exhausted = {
            name: available[name]
            for name in active_weights
            if available[name] <= shares[name]
        }
        for name, share in (exhausted or shares).items():
            quotas |= reference_quotas(
                Fraction(share), branches[name], weights, depth + 1
            )
            budget -= share
            del active_weights[name]
    return quotas


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    docs = leaves(
        spark, {("en", "a"): 10, ("en", "c"): 100, ("de", "c"): 500, ("xx", "a"): 50}
    )

    def get_quotas(tokens: int) -> list[int]:
        plan = plan_mixture(docs, MixtureConfig(WEIGHTS, tokens=tokens))
        return [row["quota"] for row in sorted(plan.collect())]

    assert get_quotas(120) == [30, 10, 80]
    assert get_quotas(400) == [290, 10, 100]
    assert get_quotas(9999) == [500, 10, 100]


@pytest.mark.parametrize("seed", range(3))
def test_quotas_match_reference_within_rounding_and_sum_to_budget(
    spark, overlapped, seed
):
    def check(seed: int) -> None:
        rng = random.Random(seed)
        paths = [
            (lang, source)
            for lang in ("en", "de", None)
            for source in ("a", "b", "c", None)
        ]
        token_counts = {
            path: rng.choice([3, 40, 700]) for path in rng.sample(paths, 10)
        }
        budget = sum(token_counts.values()) * (seed + 1) // 4
        plan = plan_mixture(
            leaves(spark, token_counts), MixtureConfig(WEIGHTS, tokens=budget)
        ).collect()
        exact_quotas = reference_quotas(Fraction(budget), token_counts)
        assert sum(row["quota"] for row in plan) == budget
        assert all(abs(row["quota"] - exact_quotas[row[:2]]) < 2 for row in plan)

    overlapped(check)


def test_each_leaf_samples_full_epochs_then_a_prefix_of_the_next(spark, either_scale):
    rng = random.Random(1)
    paths = [("en", "b")] * 9 + [("en", "a"), (None, None)]
    rows = [(n, "w " * rng.randrange(30), *rng.choice(paths)) for n in range(600)]
    docs = documents(spark, rows)
    config = MixtureConfig(WEIGHTS, share=0.4, max_epochs=3, seed=7)
    size = F.size(F.split("text", " ")).cast("long") - 1
    ranks = F.array(
        *[config.rank(F.lit(epoch).cast("long"), size) for epoch in range(3)]
    )
    ranked_rows = (
        docs.select("lang", "source", "doc_id", size, ranks).where(size > 0).collect()
    )
    expected = Counter()
    for *path, _, quota in plan_mixture(docs, config).collect():
        for epoch, _, doc_id, tokens in sorted(
            (epoch, rank, row[2], row[3])
            for row in ranked_rows
            if list(row[:2]) == path
            for epoch, rank in enumerate(row[4])
        ):
            expected[doc_id, epoch] += quota > 0
            quota -= tokens
    actual = collect_and_check_rows(sample_mixture(docs.repartition(5), config))
    assert count_by_columns(actual, "doc_id", "epoch") == +expected
    assert {row["epoch"] for row in actual} == {0, 1, 2}


def test_large_budget_samples_every_edge_case_document_with_tokens(spark):
    rows = edge_case_texts()
    actual = collect_and_check_rows(
        sample_mixture(
            documents(spark, rows), MixtureConfig(WEIGHTS, share=5, max_epochs=2)
        )
    )
    expected = Counter(
        (*row, epoch) for row in rows if split_words(row[1]) for epoch in (0, 1)
    )
    assert count_by_columns(actual, "doc_id", "text", "epoch") == expected


def test_empty_input_or_zero_budget_returns_no_rows(spark):
    assert (
        collect_and_check_rows(
            sample_mixture(documents(spark, []), MixtureConfig(WEIGHTS))
        )
        == []
    )
    assert (
        collect_and_check_rows(
            sample_mixture(
                documents(spark, [(1, "w")]), MixtureConfig(WEIGHTS, tokens=0)
            )
        )
        == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        replace(MixtureConfig(WEIGHTS), weights={"lang": {"en": -1}})
