"""As-of joins: match each left row to the latest right row at or before its timestamp.

Both sides are unioned and sorted per key, and the latest right row is forward-filled.
This costs one sort, whereas a join on ``right.clock <= left.clock`` would compare all pairs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinclock.counted import (
    COPIES,
    as_right_side,
    collapse_duplicates,
    multiply_counts,
)
from twinclock.functions.time import floor_to
from twinclock.operators.joins import left_join_sparse
from twinclock.operators.ordered import (
    HotKeys,
    last_non_null,
    build_ordered_groups,
    running_aggregate,
)

_IS_LEFT = "_is_left"
_CANDIDATE = "_candidate"


def explode_time_blocks(
    time: Column, duration: Column | int, block_size: int, origin: int = 0
) -> Column:
    """Generate one row for each fixed-size time block that overlaps ``[time, time + duration]``.

    When matches have a maximum age, replicating candidates into every block in which they can
    match lets each block be processed independently.
    """
    first = floor_to(time, block_size, origin)
    last = floor_to(time + duration, block_size, origin)
    return F.explode(F.sequence(first, last, F.lit(block_size).cast("long")))


def _union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.withColumn(_IS_LEFT, F.lit(True)).unionByName(
        right.withColumn(_IS_LEFT, F.lit(False)), allowMissingColumns=True
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    partners: Mapping[str, str],
    fields: Sequence[str],
    *,
    bucket: int | None = None,
    crowd: HotKeys | None = None,
) -> DataFrame:
    """Join each left row to its single latest match, on one or more time columns.

    Args:
        keys: equi-join key columns.
        partners: maps each output struct column to the time column to match on. The struct
            is null if there is no match; a null timestamp never matches.
        fields: right columns that make up the struct. Among candidates with the same timestamp the
            greatest struct is selected, so list the tie-breakers first.
        bucket, crowd: see ``build_ordered_groups``. Without bucketing, all time columns share one shuffle.
    """
    candidates = right.select(
        *keys, *partners.values(), F.struct(*fields).alias(_CANDIDATE)
    )
    combined = _union_sides(left, candidates)
    groups = None
    for output_col, time_col in partners.items():
        order_cols = [time_col, _IS_LEFT, _CANDIDATE]
        if groups is None:
            groups = build_ordered_groups(
                combined, keys, order_cols, bucket=bucket, crowd=crowd
            )
        else:
            groups = groups.reordered(order_cols, bucket=bucket)
        valid_candidate = F.when(F.col(time_col).isNotNull(), F.col(_CANDIDATE))
        groups = groups.scan(**{output_col: last_non_null(valid_candidate)})
    return groups.rows.where(F.col(_IS_LEFT)).drop(_IS_LEFT, _CANDIDATE)


def forward_fill_ties(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    is_left_col: str,
    fields: Sequence[str],
) -> DataFrame:
    """Compute the pairs and counts of ``asof_join_ties`` from one DataFrame with a left-side flag.

    The right row's ``fields`` are returned in a ``partner`` struct. Duplicates and ties are adjacent
    after sorting, so input already partitioned by the keys needs no further shuffle, join or
    hash table. The trade-off is that each group must fit in one task.
    """
    is_left = F.col(is_left_col)
    key_window = Window.partitionBy(*keys)
    ordered_window = key_window.orderBy(
        time_col, is_left_col, *df.drop(time_col, is_left_col, *keys).columns
    )
    # Duplicates share a rank, and an aggregate over this window includes all of them.
    first_position = F.rank().over(ordered_window)
    last_position = F.count("*").over(ordered_window)
    ranked = df.withColumns(
        {
            COPIES: last_position - first_position + 1,
            "_is_first": F.row_number().over(ordered_window) == first_position,
            "_latest": F.max(F.when(~is_left, F.col(time_col))).over(ordered_window),
        }
    )
    deduplicated = ranked.where(
        F.col("_is_first") & (is_left | F.col(time_col).isNotNull())
    )
    # Left rows collect the tied right rows. Right rows get an empty frame, keeping large ties linear in cost.
    tie_window = Window.partitionBy(*keys, "_latest").orderBy(is_left.cast("int"))
    candidates = F.collect_list(F.when(~is_left, F.struct(*fields, COPIES)))
    return (
        deduplicated.withColumn(
            "partner",
            candidates.over(tie_window.rangeBetween(Window.unboundedPreceding, -1)),
        )
        .where(is_left)
        .withColumn("partner", F.explode_outer("partner"))
        .withColumn(COPIES, F.col(COPIES) * F.coalesce(f"partner.{COPIES}", F.lit(1)))
        .drop("_is_first", "_latest")
    )


def asof_join_ties(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    block: int | None = None,
    crowd: HotKeys | None = None,
) -> DataFrame:
    """Join each left row to *all* right rows tied for the latest timestamp at or before its own.

    Duplicate result rows are collapsed and counted in ``COPIES``. Unmatched left rows are kept, with
    null right columns. Apart from the keys, the two sides must have different column names. Only the
    timestamp is forward-filled; the tied rows are then fetched by an equi-join, so they never have
    to be collected into a single row.

    With ``block``, the first key is the start of a time block of that length, and a right row
    can also match left rows in the next block.
    """
    right_times = right.select(*keys, F.col(right_time_col).alias(left_time_col))
    candidates = as_right_side(collapse_duplicates(right))
    join_keys = keys
    block_condition = F.lit(True)
    if block:
        block_col, *join_keys = keys
        right_times = right_times.withColumn(
            block_col, F.explode(F.array(block_col, F.col(block_col) + block))
        )
        candidates = candidates.withColumnRenamed(block_col, "_start")
        block_condition = (F.col(block_col) - F.col("_start")).isin(0, block)
    candidate_time = F.when(~F.col(_IS_LEFT), F.col(left_time_col))
    filled_left = (
        build_ordered_groups(
            _union_sides(left, right_times),
            keys,
            [left_time_col, _IS_LEFT],
            crowd=crowd,
        )
        .scan(**{right_time_col: running_aggregate(F.max, candidate_time)})
        .rows.where(F.col(_IS_LEFT))
        .drop(_IS_LEFT)
    )
    joined = left_join_sparse(
        collapse_duplicates(filled_left),
        candidates,
        join_keys,
        right_time_col,
        block_condition,
    )
    return multiply_counts(joined).drop("_start")
