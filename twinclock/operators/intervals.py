"""Merging and overlap joins for closed integer intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.operators.ordered import build_ordered_groups, running_aggregate
from twinclock.sources.scratch import stage

# Long integer ranges are generated in chunks of this size to keep array sizes bounded.
_NUMBERS_PER_ARRAY = 4096


def label_overlapping_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end_expr: Column,
    label_col: str,
    bucket: int,
) -> DataFrame:
    """Label each group of directly or transitively overlapping intervals with its earliest start.

    An interval extends from its ``start`` column to ``end_expr``. It begins a new group if it starts
    after all preceding intervals have ended.
    """
    is_group_start = F.col("_covered").isNull() | (F.col(start) > F.col("_covered"))
    return (
        build_ordered_groups(intervals, keys, [start], bucket=bucket)
        .scan(_covered=running_aggregate(F.max, end_expr, inclusive=False))
        # Among intervals with the same start, only the first begins the group, so it must stay first.
        .then_by("_covered")
        .scan(
            **{
                label_col: running_aggregate(
                    F.max, F.when(is_group_start, F.col(start))
                )
            }
        )
        .rows.drop("_covered")
    )


def _explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    chunk_start = F.explode(
        F.sequence(first, last, F.lit(_NUMBERS_PER_ARRAY).cast("long"))
    )
    chunk_end = F.least(F.col(output_col) + (_NUMBERS_PER_ARRAY - 1), last)
    return df.withColumn(output_col, chunk_start).withColumn(
        output_col, F.explode(F.sequence(output_col, chunk_end))
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    bucket: int,
) -> DataFrame:
    """Join left and right intervals that have equal keys and share at least one point.

    Returns the keys and two structs, ``left`` and ``right``. Both sides must have the same
    columns, and neither may contain duplicate rows.

    When two intervals overlap, one starts within the other. A sweep line numbers each side's starts,
    so the starts within an interval form a contiguous index range that an equi-join can fetch.
    No non-overlapping pairs are generated, regardless of interval density or length.
    """
    interval = F.struct(*[name for name in left.columns if name not in keys]).alias(
        "interval"
    )
    endpoints = F.inline(
        F.array(
            F.struct(F.col(start).alias("at"), F.lit(False).alias("closes")),
            F.struct(F.col(end).alias("at"), F.lit(True).alias("closes")),
        )
    )
    events = left.select(
        *keys, F.lit(True).alias("is_left"), interval, endpoints
    ).unionByName(
        right.select(*keys, F.lit(False).alias("is_left"), interval, endpoints)
    )
    is_left = F.col("is_left")
    is_start = ~F.col("closes")
    sweep = build_ordered_groups(
        events, keys, ["at", "closes", "is_left"], bucket=bucket
    ).scan(
        lefts=running_aggregate(F.sum, (is_start & is_left).cast("long")),
        rights=running_aggregate(F.sum, (is_start & ~is_left).cast("long")),
    )
    numbered_events = stage(
        sweep.rows.withColumns(
            {
                "number": F.when(is_left, F.col("lefts")).otherwise(F.col("rights")),
                "others": F.when(is_left, F.col("rights")).otherwise(F.col("lefts")),
            }
        )
    )
    ranges = (
        numbered_events.groupBy(*keys, "is_left", "interval")
        .agg((F.min("others") + 1).alias("first"), F.max("others").alias("last"))
        .where(F.col("first") <= F.col("last"))
    )
    starts = numbered_events.where(is_start).select(
        *keys, "number", (~is_left).alias("is_left"), F.col("interval").alias("inner")
    )
    outer, inner = F.col("interval"), F.col("inner")
    return (
        _explode_range(ranges, "number", F.col("first"), F.col("last"))
        .join(starts, ["number", "is_left", *keys])
        .select(
            *keys,
            F.when(is_left, outer).otherwise(inner).alias("left"),
            F.when(is_left, inner).otherwise(outer).alias("right"),
        )
    )
