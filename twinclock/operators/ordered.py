"""Skew-tolerant running computations over ordered groups of any size.

A window function processes a whole group in one task, and adaptive query execution cannot split
it. Potentially large groups are therefore split into ordered *slices*. Each slice is reduced to
one partial aggregate; a window over those aggregates computes each slice's initial state from the
preceding slices; and that state is added to the slice's own window as a seed row. The result is
identical to that of a single window over the whole group.

Groups are sliced in two ways:

* A group that spans the full time range is always bucketed on its leading order column.
* A group has a *hot key* if its row count, or that of one of its buckets, exceeds
  ``spark.twinclock.maxGroupRows``. Only these groups are range-partitioned on all order columns,
  which also splits bursts, ties and exact duplicates.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from twinclock.functions.time import int_div
from twinclock.operators.joins import union_all
from twinclock.sources.scratch import stage_lookup, stage

MAX_GROUP_ROWS = "spark.twinclock.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 2_000_000
# Slices are hash-partitioned across tasks; several slices per task reduce skew from collisions.
_SLICES_PER_TASK = 4

_SLICE = "_slice"
_SEED = "_seed"


@dataclass(frozen=True)
class WindowFold:
    """A running computation that can be resumed from a partial aggregate of the preceding rows.

    Attributes:
        value: the input expression for each row.
        summarize: computes a slice's partial aggregate from its values and their sort keys.
        inherit: computes a slice's initial state from the partial aggregates and their window.
        run: computes the result for each row from the values and their window.
    """

    value: Column
    summarize: Callable[[Column, Column], Column]
    inherit: Callable[[Column, WindowSpec], Column]
    run: Callable[[Column, WindowSpec], Column]


def _cumulative_window_fn(agg_fn: Callable[[Column], Column], inclusive: bool):
    frame_end = Window.currentRow if inclusive else -1
    return lambda value, window: agg_fn(value).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def running_aggregate(
    agg_fn: Callable[[Column], Column], value: Column, inclusive: bool = True
) -> WindowFold:
    """Compute a running ``F.sum``, ``F.min`` or ``F.max``, optionally excluding the current row."""
    return WindowFold(
        value,
        summarize=lambda values, _: agg_fn(values),
        inherit=_cumulative_window_fn(agg_fn, inclusive=False),
        run=_cumulative_window_fn(agg_fn, inclusive),
    )


def row_position() -> WindowFold:
    """Compute the 1-based row number within each group."""
    return running_aggregate(F.sum, F.lit(1))


def _full_window_fn(agg_fn: Callable[[Column], Column]):
    return lambda values, window: agg_fn(values).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def total(value: Column) -> WindowFold:
    """Compute the sum of a non-null integer value over each row's whole group."""
    window_sum = _full_window_fn(F.sum)
    return WindowFold(
        value,
        summarize=lambda values, _: F.sum(values),
        inherit=lambda sums, window: window_sum(sums, window) - sums,
        run=window_sum,
    )


def group_extreme(agg_fn: Callable[[Column], Column], value: Column) -> WindowFold:
    """Compute ``F.min`` or ``F.max`` of a value over each row's whole group."""
    window_fn = _full_window_fn(agg_fn)
    return WindowFold(
        value,
        summarize=lambda values, _: agg_fn(values),
        inherit=window_fn,
        run=window_fn,
    )


def last_non_null(value: Column) -> WindowFold:
    """Forward-fill with the last non-null value up to and including each row."""

    def last_ignore_nulls(values: Column) -> Column:
        return F.last(values, ignorenulls=True)

    return WindowFold(
        value,
        summarize=lambda values, sort_key: F.max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        inherit=_cumulative_window_fn(last_ignore_nulls, inclusive=False),
        run=_cumulative_window_fn(last_ignore_nulls, inclusive=True),
    )


def previous_value(value: Column) -> WindowFold:
    """Lag a value by one row; the result is null on a group's first row."""

    def lag_over(values: Column, window: WindowSpec) -> Column:
        return F.lag(values).over(window)

    return WindowFold(value, summarize=F.max_by, inherit=lag_over, run=lag_over)


@dataclass(frozen=True)
class HotKeys:
    """The keys of groups too large for a single task. Falsy if there are none."""

    groups: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.groups is not None

    def members(self, df: DataFrame) -> DataFrame:
        return df.join(self.groups, self.groups.columns, "left_semi").select(df.columns)

    def others(self, df: DataFrame) -> DataFrame:
        if not self:
            return df
        return df.join(self.groups, self.groups.columns, "left_anti").select(df.columns)


NO_HOT_KEYS = HotKeys()


def get_max_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column | None = None,
    limit: int | None = None,
) -> HotKeys:
    """Find the keys of groups that exceed the row limit, applied per bucket if one is given.

    This takes one pass over the key columns, with map-side aggregation.
    """
    limit = limit or get_max_group_rows(df.sparkSession)
    if bucket is None:
        load_df = df.groupBy(*keys).agg(F.count("*").alias("_load"))
    else:
        # One task processes all of a group's partial aggregates, so limit the bucket count too.
        bucket_counts_df = df.groupBy(*keys, bucket).agg(F.count("*").alias("_load"))
        load_df = bucket_counts_df.groupBy(*keys).agg(
            F.greatest(F.max("_load"), F.count("*")).alias("_load")
        )
    hot_keys_df = stage(load_df.where(F.col("_load") > limit).select(*keys))
    return NO_HOT_KEYS if hot_keys_df.isEmpty() else HotKeys(stage_lookup(hot_keys_df))


def _slice_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    num_slices = _SLICES_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sliced_df = (
        # Use the source partition id as a tiebreaker for rows that are equal in every column.
        df.withColumn(_SLICE, F.spark_partition_id())
        .repartitionByRange(num_slices, *columns, _SLICE)
        .withColumn(_SLICE, F.spark_partition_id())
    )
    # Range bounds are resampled on each evaluation, so materialize to keep slice ids stable.
    return stage(sliced_df)


def _is_sliced(part: DataFrame) -> bool:
    return _SLICE in part.columns


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, sorted ascending with nulls first. Create with ``build_ordered_groups``.

    Operations can be chained. Sliced and unsliced groups are kept in separate DataFrames, so a
    chain of any length costs only one shuffle and one sort for the unsliced groups.
    """

    _parts: tuple[DataFrame, ...]
    keys: tuple[str, ...]
    order: tuple[str, ...]
    _scanned: bool = False

    @property
    def sliced(self) -> bool:
        return any(map(_is_sliced, self._parts))

    @property
    def rows(self) -> DataFrame:
        return union_all(part.drop(_SLICE) for part in self._parts)

    def where(self, condition: Column) -> "OrderedGroups":
        return self._each_part(lambda part: part.where(condition))

    def with_columns(self, **columns: Column) -> "OrderedGroups":
        return self._each_part(lambda part: part.withColumns(columns))

    def drop(self, *columns: str) -> "OrderedGroups":
        return self._each_part(lambda part: part.drop(*columns))

    def then_by(self, *columns: str) -> "OrderedGroups":
        """Add tiebreaker columns, which must be consistent with the order of earlier scans."""
        return replace(self, order=(*self.order, *columns))

    def scan(self, **folds: WindowFold) -> "OrderedGroups":
        """Add a column for each fold."""
        return replace(
            self._each_part(lambda part: self._scan(part, folds)), _scanned=True
        )

    def reordered(
        self,
        order_cols: Sequence[str],
        further_keys: Sequence[str] = (),
        bucket: int | None = None,
    ) -> "OrderedGroups":
        """Return the groups with a new sort order and any additional grouping keys.

        Unsliced groups are not reshuffled. Sliced groups are rebuilt by ``build_ordered_groups``.
        """
        keys, parts = (*self.keys, *further_keys), []
        for part in self._parts:
            if _is_sliced(part):
                df = self._settled(part).drop(_SLICE)
                parts += build_ordered_groups(
                    df, keys, order_cols, bucket=bucket
                )._parts
            else:
                parts.append(part)
        return OrderedGroups(tuple(parts), keys, tuple(order_cols))

    def with_history(self, output_col: str, input_col: str, num_lags: int) -> DataFrame:
        """Add an array of a column's previous ``num_lags`` values, most recent first."""
        return self._each_part(
            lambda part: self._history(part, output_col, input_col, num_lags)
        ).rows

    def _each_part(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> "OrderedGroups":
        return replace(self, _parts=tuple(map(transform, self._parts)))

    def _settled(self, part: DataFrame) -> DataFrame:
        """Stage a sliced part after a scan, so reading it twice does not recompute that scan."""
        return stage(part) if self._scanned else part

    def _scan(self, part: DataFrame, folds: Mapping[str, WindowFold]) -> DataFrame:
        group_window = Window.partitionBy(*self.keys)
        if not _is_sliced(part):
            ordered_window = group_window.orderBy(*self.order)
            return part.withColumns(
                {
                    name: fold.run(fold.value, ordered_window)
                    for name, fold in folds.items()
                }
            )
        values_df = self._settled(part).withColumns(
            {name: fold.value for name, fold in folds.items()}
        )
        sort_key = F.struct(*self.order)
        partial_aggs_df = values_df.groupBy(_SLICE, *self.keys).agg(
            *[
                fold.summarize(F.col(name), sort_key).alias(name)
                for name, fold in folds.items()
            ]
        )
        cross_slice_window = group_window.orderBy(_SLICE)
        seeds_df = partial_aggs_df.withColumns(
            {
                name: fold.inherit(F.col(name), cross_slice_window)
                for name, fold in folds.items()
            }
            | {_SEED: F.lit(True)}
        )
        slice_window = Window.partitionBy(_SLICE, *self.keys).orderBy(
            F.desc(_SEED), *self.order
        )
        return (
            values_df.unionByName(seeds_df, allowMissingColumns=True)
            .withColumns(
                {
                    name: fold.run(F.col(name), slice_window)
                    for name, fold in folds.items()
                }
            )
            .where(F.col(_SEED).isNull())
            .drop(_SEED)
        )

    def _history(
        self, part: DataFrame, output_col: str, input_col: str, num_lags: int
    ) -> DataFrame:
        def build_lag_array(window: WindowSpec) -> Column:
            return F.array(
                *[
                    F.lag(input_col, offset).over(window)
                    for offset in range(1, num_lags + 1)
                ]
            )

        group_window = Window.partitionBy(*self.keys)
        if not _is_sliced(part):
            return part.withColumn(
                output_col, build_lag_array(group_window.orderBy(*self.order))
            )
        # Only a slice's first rows lag across its boundary, and only into earlier slices' last rows.
        slice_window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        numbered_df = self._settled(part).withColumns(
            {
                "_place": F.row_number().over(slice_window),
                "_closing": F.lead(F.lit(1), num_lags).over(slice_window).isNull(),
                output_col: build_lag_array(slice_window),
            }
        )
        numbered_df = stage(numbered_df)
        is_leading_row = F.col("_place") <= num_lags
        recomputed_df = (
            numbered_df.where(is_leading_row | F.col("_closing"))
            .withColumn(
                output_col, build_lag_array(group_window.orderBy(_SLICE, "_place"))
            )
            .where(is_leading_row)
        )
        return (
            numbered_df.where(~is_leading_row)
            .unionByName(recomputed_df)
            .drop("_place", "_closing")
        )


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    *,
    bucket: int | None = None,
    crowd: HotKeys | None = None,
) -> OrderedGroups:
    """Group and order rows for running computations, slicing groups where needed.

    Args:
        keys: grouping columns.
        order_cols: sort columns within a group. Rows that tie on all of them have undefined order.
        bucket: split every group into buckets of this width on the leading order column, which
            must be an integer. Bucketed rows are read twice, so stage them if they are expensive.
        crowd: the result of ``find_hot_keys``, if already computed.
    """
    bucket_id = int_div(F.col(order_cols[0]), bucket) if bucket else None
    if crowd is None:
        crowd = find_hot_keys(df, keys, bucket_id)
    parts = [df.withColumn(_SLICE, bucket_id) if bucket else df]
    if crowd:
        non_skewed_df = crowd.others(parts[0])
        skewed_df = _slice_by_range(crowd.members(df), [*keys, *order_cols])
        parts = (
            [non_skewed_df.unionByName(skewed_df)]
            if bucket
            else [non_skewed_df, skewed_df]
        )
    return OrderedGroups(tuple(parts), tuple(keys), tuple(order_cols))
