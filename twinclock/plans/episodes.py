"""Detect episodes: runs of messages whose inter-arrival gaps are all stretched or all compressed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.columns import RECEPTION, STREAM_KEY, TIME
from twinclock.functions.time import int_div, regime
from twinclock.operators.ordered import (
    HotKeys,
    OrderedGroups,
    group_extreme,
    build_ordered_groups,
    row_position,
    total,
)
from twinclock.operators.quantiles import exact_quantile
from twinclock.operators.runs import number_runs
from twinclock.plans.timing import (
    ARRIVAL_ORDER,
    STREAM_MINUTE_KEYS,
    VALID,
    compare_with_predecessor,
    prepare_timing_ticks,
)
from twinclock.settings import DEFAULT_SETTINGS, MINUTE, Settings


def _tag_runs(timing: OrderedGroups) -> OrderedGroups:
    # Filter out invalid rows first, so a run continues across a gap or a reconnect.
    valid_timing = timing.where(F.col("d_status") == VALID).with_columns(
        run_sign=F.signum("d_micro").cast("int"), episode_size_micro=F.abs("d_micro")
    )
    return number_runs(valid_timing, "run_sign", "run_id")


def _aggregate_runs(messages: OrderedGroups, *aggregates: Column) -> DataFrame:
    runs = messages.reordered(["episode_size_micro"], further_keys=["run_id"])
    ranked_df = runs.scan(rank=row_position(), size=total(F.lit(1))).rows
    return ranked_df.groupBy(*runs.keys, "run_sign").agg(
        F.count("*").alias("run_length"),
        exact_quantile("episode_size_micro", 0.5)
        .cast("double")
        .alias("run_median_size_micro"),
        F.min(RECEPTION).alias("run_start_time"),
        F.max(RECEPTION).alias("run_end_time"),
        *aggregates,
    )


def _tag_runs_by_minute(
    timing: DataFrame | OrderedGroups, hot_keys: HotKeys | None
) -> OrderedGroups:
    """Tag runs in timing rows, grouping them by stream and minute unless already grouped."""
    if isinstance(timing, OrderedGroups):
        return _tag_runs(timing)
    return _tag_runs(
        build_ordered_groups(timing, STREAM_MINUTE_KEYS, ARRIVAL_ORDER, crowd=hot_keys)
    )


def _aggregate_episodes(messages: OrderedGroups, settings: Settings) -> DataFrame:
    """Compute per-run aggregates in an ordered scan and keep each run's median row.

    There are too many runs per task for a hash aggregation.
    """
    runs = messages.reordered(["episode_size_micro"], further_keys=["run_id"])
    aggregates = {
        "run_length": total(F.lit(1)),
        "run_start_time": group_extreme(F.min, F.col(RECEPTION)),
        "run_end_time": group_extreme(F.max, F.col(RECEPTION)),
        "_began": group_extreme(F.min, F.col(TIME)),
        "total_distortion_micro": total(F.col("d_micro")),
    }
    ranked_df = runs.scan(rank=row_position(), **aggregates).rows
    median_df = ranked_df.where(F.col("rank") == int_div(F.col("run_length") + 1, 2))
    return median_df.select(
        *runs.keys,
        "run_sign",
        "run_length",
        F.col("episode_size_micro").cast("double").alias("run_median_size_micro"),
        "run_start_time",
        "run_end_time",
        F.col("_began").alias(TIME),
        "total_distortion_micro",
    ).withColumn("regime", regime(settings.regime_cut))


def tag_episodes(
    timing: DataFrame | OrderedGroups, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return distorted messages tagged with their run's sign and ID within each stream-minute."""
    return _tag_runs_by_minute(timing, hot_keys).rows


def find_episodes(
    timing: DataFrame | OrderedGroups,
    settings: Settings = DEFAULT_SETTINGS,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return one row per run with its length, exact median size, time bounds and total distortion.

    Runs are split at minute boundaries. If the regime cutoff falls within a minute, a run that
    crosses it is assigned to the regime in which it started.
    """
    return _aggregate_episodes(_tag_runs_by_minute(timing, hot_keys), settings)


def episodes_from_messages(
    messages: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Compute the result of ``find_episodes`` from messages already tagged by ``tag_episodes``."""
    return _aggregate_episodes(
        build_ordered_groups(messages, STREAM_MINUTE_KEYS, ["run_id"], crowd=hot_keys),
        settings,
    )


def find_unbroken_episodes(
    ticks: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find runs over each stream's entire session, without splitting at minute boundaries."""
    streams = build_ordered_groups(
        prepare_timing_ticks(ticks, settings), STREAM_KEY, ARRIVAL_ORDER, bucket=MINUTE
    )
    timing = compare_with_predecessor(streams).drop(
        "regime", "lag_micro", "reception_gap"
    )
    return _aggregate_runs(
        _tag_runs(timing), F.count_distinct("minute_bucket").alias("minute_count")
    )
