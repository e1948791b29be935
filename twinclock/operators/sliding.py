"""Per-row aggregates over sliding time windows.

Spark re-aggregates a sliding frame for every row, which is quadratic in a stream's event rate.
These operators need only running aggregates, so they are linear and can be sliced.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.functions.time import floor_to
from twinclock.operators.ordered import build_ordered_groups, running_aggregate

Aggregate = tuple[Callable[[Column], Column], Column]


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    width: int,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add sums of integer values over ``[time_col - width, time_col)``; null or 0 if it is empty.

    Each row is added to the running sums just after its timestamp, and subtracted when it expires.
    """

    def build_event(offset: int, sign: int) -> Column:
        return F.struct(
            (F.col(time_col) + offset).alias("_at"), F.lit(sign).alias("_sign")
        )

    events_df = df.select(
        "*",
        F.inline(
            F.array(build_event(0, 0), build_event(1, 1), build_event(width + 1, -1))
        ),
    ).withColumn("_reads", F.col("_sign") == 0)
    running_sums = {
        name: running_aggregate(F.sum, value * F.col("_sign"))
        for name, value in values.items()
    }
    return (
        build_ordered_groups(events_df, keys, ["_at", "_reads"], bucket=width)
        .scan(**running_sums)
        .rows.where("_reads")
        .drop("_at", "_sign", "_reads")
    )


def with_leading_aggregates(
    points_df: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    width: int,
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """Add aggregates of ``df`` over ``[time_col, time_col + width)`` to each distinct query point.

    Each aggregate pairs ``F.sum``, ``F.min`` or ``F.max`` with its input. Time is split into blocks
    of the window's width, so every window is a suffix of one block plus a prefix of the next. A
    backward scan computes the suffix and a forward scan the prefix. ``points_df`` is read twice.
    """
    block_start = floor_to(F.col(time_col), width)
    block_keys = ["_block", *keys]
    point_blocks_df = points_df.withColumn(
        "_block", F.explode(F.array(block_start, block_start + width))
    )
    inputs_df = df.select(
        block_start.alias("_block"),
        *keys,
        time_col,
        F.lit(True).alias("_is_row"),
        *[value.alias(name) for name, (_, value) in aggregates.items()],
    ).join(point_blocks_df, block_keys, "left_semi")
    # Sort a point before rows at the same offset, so they count in its suffix but not its prefix.
    sort_key = F.pmod(F.col(time_col), F.lit(width)) * 2 + F.col(
        "_is_row"
    ).isNotNull().cast("int")
    combined_df = inputs_df.unionByName(
        point_blocks_df, allowMissingColumns=True
    ).withColumns({"_head": sort_key, "_tail": -sort_key})
    for order_col in ("_head", "_tail"):
        folds = {
            name + order_col: running_aggregate(agg_fn, F.col(name))
            for name, (agg_fn, _) in aggregates.items()
        }
        combined_df = (
            build_ordered_groups(combined_df, block_keys, [order_col])
            .scan(**folds)
            .rows
        )

    def select_partial_aggregate(name: str) -> Column:
        in_first_block = F.col("_block") == block_start
        return F.when(in_first_block, F.col(f"{name}_tail")).otherwise(
            F.col(f"{name}_head")
        )

    return (
        combined_df.where(F.col("_is_row").isNull())
        .groupBy(*points_df.columns)
        .agg(
            *[
                agg_fn(select_partial_aggregate(name)).alias(name)
                for name, (agg_fn, _) in aggregates.items()
            ]
        )
    )
