"""For each query, find the last numbered entry in its group whose value does not exceed a limit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.functions.time import int_div
from twinclock.operators.joins import left_join_sparse
from twinclock.sources.scratch import stage

FAN_OUT = 128


def _build_min_tree(
    entries: DataFrame, keys: Sequence[str], max_index: int, fan_out: int
) -> list[DataFrame]:
    """Build a range-minimum tree per group: one DataFrame per level, with the ``_children`` of each ``_node``."""
    levels, child_nodes = [], entries
    while not levels or fan_out ** len(levels) <= max_index:
        children = F.collect_list(F.struct("number", "value", "payload")).alias(
            "_children"
        )
        parent = int_div(F.col("number"), fan_out).alias("_node")
        levels.append(stage(child_nodes.groupBy(*keys, parent).agg(children)))
        child_nodes = levels[-1].select(
            *keys,
            F.col("_node").alias("number"),
            F.array_min("_children.value").alias("value"),
            F.lit(None).cast(entries.schema["payload"].dataType).alias("payload"),
        )
    return levels


def find_last_within_limit(
    queries: DataFrame, entries: DataFrame, keys: Sequence[str], fan_out: int = FAN_OUT
) -> DataFrame:
    """Add the ``payload`` of the last entry at or before a query's ``number`` with ``value <= limit``.

    Entries have the keys, a non-negative ``number`` that is unique within their group, a ``value``
    and a ``payload``. With bounds on two orderings, a single sorted scan is not enough. Each query
    ascends a range-minimum tree until an earlier subtree contains a match, then descends into it. Each
    step is an equi-join with at most ``fan_out`` children, so groups can be arbitrarily large.
    """
    (max_index,) = (
        queries.select("number")
        .union(entries.select("number"))
        .agg(F.max("number"))
        .first()
    )
    levels = _build_min_tree(entries, keys, max_index or 0, fan_out)
    found = F.col("_found")

    def search_node(
        df: DataFrame, level: int, node: Column, upper_bound: Column
    ) -> DataFrame:
        def is_candidate(child: Column) -> Column:
            return (child["number"] < upper_bound) & (child["value"] <= F.col("limit"))

        last_match = F.array_max(F.filter("_children", is_candidate)).withField(
            "level", F.lit(level)
        )
        joined = left_join_sparse(
            df.withColumn("_node", node), levels[level], keys, "_node"
        )
        return joined.withColumn("_found", F.coalesce(last_match, found)).drop(
            "_node", "_children"
        )

    result = queries.withColumn("_found", F.lit(None))
    for level in range(len(levels)):
        child_index = int_div(F.col("number"), fan_out**level)
        node = F.when(found.isNull(), int_div(child_index, fan_out))
        result = search_node(
            result, level, node, child_index if level else child_index + 1
        )
    for level in reversed(range(len(levels) - 1)):
        result = search_node(
            result,
            level,
            F.when(found["level"] > level, found["number"]),
            F.col("number"),
        )
    return result.withColumn("payload", found["payload"]).drop("_found")
