"""Mix data sources to target weights using hierarchical token budget allocation."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinclock.llm.expressions import index_array, word_count
from twinclock.llm.frames import (
    with_lookup_columns,
    materialize_with_broadcast_hint,
    materialize,
)

# The partial epoch's cutoff is found by radix selection on document ranks. Per leaf, a task handles
# 256 bucket totals in each of the first passes and 1 in 65,536 documents in the last.
_RADIX_SHIFTS = (56, 48, 0)


@dataclass(frozen=True)
class MixtureConfig:
    """Hierarchical target weights and the token budget for a data mixture.

    Attributes:
        weights: maps each level's column, top level first, to the weights of its values. Weights
            are relative to the siblings present in the data. A zero weight excludes the branch.
        default_weight: the weight for unlisted values and nulls.
        tokens: the token budget. If None, ``share`` times the corpus token count is used.
        max_epochs: the maximum number of times a document may be sampled.
    """

    weights: Mapping[str, Mapping[str, float]]
    default_weight: float = 1.0
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        explicit_weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if (
            min(*explicit_weights, self.default_weight, self.share, self.tokens or 0)
            < 0
        ):
            raise ValueError("weights and budgets cannot be negative")
        if not self.weights or self.max_epochs < 1:
            raise ValueError("a mixture needs a level and an epoch")

    @property
    def path(self) -> Column:
        return F.array(*[F.col(level).cast("string") for level in self.weights])

    def weight(self, depth: int) -> Column:
        """Return the weight of the node at the given depth of ``path``."""
        level_weights = list(self.weights.values())[depth].items()
        cases = [
            F.when(F.col("path")[depth] == value, float(weight))
            for value, weight in level_weights
        ]
        return F.coalesce(*cases, F.lit(float(self.default_weight)))

    def rank(self, epoch: Column, tokens: Column) -> Column:
        """Return a document's seeded pseudorandom sort key for an epoch."""
        return F.xxhash64(F.lit(self.seed), epoch, "doc_id", tokens)


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each ``parent``'s ``budget`` among its children by ``weight``, capped at ``capacity``.

    Nodes are ordered by capacity per unit weight. A node is exhausted if its share of the budget
    remaining after the preceding nodes reaches its capacity. The other nodes split the rest, with
    cumulative rounding to preserve the token total.
    """
    weight = F.col("weight")
    capacity = F.col("capacity")
    budget = F.col("budget")
    sibling_window = Window.partitionBy("parent").orderBy(capacity / weight, "path")
    running_window = sibling_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    remaining_budget = budget - F.sum(capacity).over(running_window) + capacity
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    is_exhausted = F.col("exhausted")
    shared_budget = budget - F.sum(F.when(is_exhausted, capacity).otherwise(0)).over(
        full_window
    )
    active_weight = F.sum(F.when(~is_exhausted, weight))
    cumulative_allocation = F.round(
        shared_budget
        * (active_weight.over(running_window) / active_weight.over(full_window))
    ).cast("long")
    allocation = F.col("handed_out") - F.coalesce(
        F.lag("handed_out").over(sibling_window), F.lit(0)
    )
    return (
        nodes.withColumn(
            "exhausted", remaining_budget * weight / remaining_weight >= capacity
        )
        .withColumn("handed_out", cumulative_allocation)
        .withColumn(
            "quota",
            F.when(is_exhausted, capacity).otherwise(F.least(allocation, capacity)),
        )
        .select("path", "supply", "quota")
    )


def _compute_quotas(token_counts: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return each leaf's ``path``, available tokens (``supply``) and token ``quota``.

    A node's capacity is the sum of its leaves' capacities, so a shortfall is redistributed among
    siblings first and propagates upward only when all of them are exhausted.
    """
    leaves = materialize(
        token_counts.groupBy("path").agg(F.sum("n_tokens").alias("supply"))
    )
    budget = mixture.tokens
    if budget is None:
        budget = round(mixture.share * (leaves.agg(F.sum("supply")).first()[0] or 0))
    depths = range(len(mixture.weights))
    for depth in depths:
        leaves = leaves.where(mixture.weight(depth) > 0)

    def aggregate_level(depth: int) -> DataFrame:
        nodes = leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
        return nodes.agg(F.sum("supply").alias("supply")).withColumns(
            {
                "parent": F.slice("path", 1, depth),
                "weight": mixture.weight(depth),
                "capacity": F.col("supply") * mixture.max_epochs,
            }
        )

    quotas = _allocate_sibling_budgets(
        aggregate_level(0).withColumn("budget", F.lit(budget).cast("long"))
    )
    for depth in depths[1:]:
        budgets = quotas.select(
            F.col("path").alias("parent"), F.col("quota").alias("budget")
        )
        quotas = _allocate_sibling_budgets(
            aggregate_level(depth).join(budgets, "parent")
        )
    return quotas


def _compute_epoch_cutoffs(
    token_counts: DataFrame, quotas: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    """Return each leaf's number of full ``epochs`` and the inclusive rank cutoff for the next."""
    full_epochs = F.call_function("div", F.col("quota"), F.col("supply"))
    cutoffs = materialize_with_broadcast_hint(
        quotas.select(
            "path",
            full_epochs.alias("epochs"),
            (F.col("quota") % F.col("supply")).alias("wanted"),
            F.lit(None).cast("long").alias("cut"),
        )
    )
    rank = mixture.rank(F.col("epochs"), F.col("n_tokens"))
    is_candidate = F.col("wanted") > 0
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy("cut")
    ) - F.col("tokens")
    for shift in _RADIX_SHIFTS:
        cutoff_buckets = (
            token_counts.join(cutoffs, "path")
            .where(is_candidate)
            .groupBy("path", "wanted", F.shiftright(rank, shift).alias("cut"))
            .agg(F.sum("n_tokens").alias("tokens"))
            .withColumn("wanted", F.col("wanted") - preceding_tokens)
            .where("wanted > 0 AND wanted <= tokens")
        )
        cutoffs = materialize_with_broadcast_hint(
            cutoffs.select("path", "epochs").join(
                cutoff_buckets.drop("tokens"), "path", "left"
            )
        )
        is_candidate = F.shiftright(rank, shift) == F.col("cut")
    return cutoffs


def _with_token_counts(docs: DataFrame, tokens: Column | None) -> DataFrame:
    n_tokens = word_count("text") if tokens is None else tokens.cast("long")
    return docs.withColumn("n_tokens", n_tokens)


def _select_sampling_columns(
    docs_with_counts: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    token_counts = materialize(
        docs_with_counts.select("doc_id", "n_tokens", mixture.path.alias("path"))
    )
    return token_counts.where("n_tokens > 0")


def plan_mixture(
    docs: DataFrame, mixture: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return each leaf's level columns, available tokens (``supply``) and token ``quota``."""
    level_columns = [
        F.col("path")[depth].alias(level) for depth, level in enumerate(mixture.weights)
    ]
    quotas = _compute_quotas(
        _select_sampling_columns(_with_token_counts(docs, tokens), mixture), mixture
    )
    return quotas.select(*level_columns, "supply", "quota")


def sample_mixture(
    docs: DataFrame, mixture: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and zero-based ``epoch``, with ``n_tokens``.

    Each leaf samples its documents in a new seeded order every epoch, up to and including the
    document that fills its quota. Sampling is independent of partitioning, and a larger budget
    only adds rows to a leaf whose quota it raises. A budget above total capacity selects everything.

    ``tokens`` gives each document's token count and defaults to its word count. Documents with no
    tokens are never sampled. Null is a distinct value at every level. Rows with the same id (even
    null) and token count each count toward the quota but are sampled together.
    """
    docs_with_counts = _with_token_counts(docs, tokens)
    token_counts = _select_sampling_columns(docs_with_counts, mixture)
    cutoffs = _compute_epoch_cutoffs(
        token_counts, _compute_quotas(token_counts, mixture), mixture
    )

    def count_epochs(leaf: Column) -> dict[str, Column]:
        n_tokens = F.col("n_tokens")
        extra_epoch = F.when(
            mixture.rank(leaf["epochs"], n_tokens) <= leaf["cut"], 1
        ).otherwise(0)
        return {"epoch": F.when(n_tokens > 0, leaf["epochs"] + extra_epoch).cast("int")}

    docs_with_epochs = with_lookup_columns(
        docs_with_counts, cutoffs, {"path": mixture.path}, count_epochs
    )
    return docs_with_epochs.withColumn("epoch", F.explode(index_array(F.col("epoch"))))
