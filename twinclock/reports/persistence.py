"""Timing distortion persistence reports: run lengths, autocorrelation and cross-exchange overlap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinclock.columns import BINANCE, KUCOIN, STREAM_KEY
from twinclock.functions.statistics import correlation
from twinclock.functions.ticks import instrument
from twinclock.operators.intervals import overlap_join
from twinclock.operators.ordered import HotKeys, build_ordered_groups
from twinclock.plans.summaries import is_persistent
from twinclock.plans.timing import ARRIVAL_ORDER, STREAM_MINUTE_KEYS, VALID
from twinclock.settings import DEFAULT_SETTINGS, MINUTE, Settings
from twinclock.sources.scratch import stage


def compute_run_length_distribution(episodes: DataFrame) -> DataFrame:
    """Count runs by length, with the share of runs and of messages at or above each run length."""
    group_keys = ["exchange", "regime", "run_sign"]
    # Window partitions stay small: one row per length, and n messages give at most sqrt(2n) lengths.
    group_window = Window.partitionBy(*group_keys)
    cumulative_window = group_window.orderBy(F.desc("run_length"))
    run_count = F.sum("episode_count")
    message_count = F.sum(F.col("episode_count") * F.col("run_length"))
    length_counts = episodes.groupBy(*group_keys, "run_length").agg(
        F.count("*").alias("episode_count"),
        F.avg("run_median_size_micro").alias("mean_size_micro"),
    )
    return length_counts.select(
        *group_keys,
        "run_length",
        "episode_count",
        (run_count.over(cumulative_window) / run_count.over(group_window)).alias(
            "episode_share_at_least"
        ),
        (
            message_count.over(cumulative_window) / message_count.over(group_window)
        ).alias("message_share_at_least"),
        "mean_size_micro",
    )


def get_longest_runs(episodes: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` longest runs for each stream, regime and sign.

    Spark also applies the limit before the shuffle, so only each group's top rows are shuffled.
    """
    group_keys = [*STREAM_KEY, "regime", "run_sign"]
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("run_length"), F.desc("run_median_size_micro"), "minute_bucket", "run_id"
    )
    return episodes.select(
        *group_keys,
        F.row_number().over(rank_window).alias("place"),
        "minute_bucket",
        "run_id",
        "run_length",
        "run_median_size_micro",
        (F.col("run_end_time") - F.col("run_start_time")).alias("duration_micro"),
        "total_distortion_micro",
    ).where(F.col("place") <= top_n)


def build_distortion_pairs(
    timing: DataFrame, steps: int = 10, crowd: HotKeys | None = None
) -> DataFrame:
    """Pair each valid distortion of one feed with up to ``steps`` preceding ones in its stream and minute."""
    minute_groups = build_ordered_groups(
        timing, STREAM_MINUTE_KEYS, ARRIVAL_ORDER, crowd=crowd
    )
    return (
        minute_groups.where(F.col("d_status") == VALID)
        .with_history("history", "d_micro", steps)
        .select(
            "exchange",
            "name",
            "regime",
            F.col("d_micro").alias("later"),
            F.posexplode("history").alias("step", "earlier"),
        )
        .where(F.col("earlier").isNotNull())
        .withColumn("step", F.col("step") + 1)
    )


def compute_autocorrelation(pairs: DataFrame) -> DataFrame:
    """Compute sign agreement and Pearson correlation per step from ``build_distortion_pairs`` output."""
    sign_product = F.signum("earlier") * F.signum("later")
    return pairs.groupBy("exchange", "name", "regime", "step").agg(
        F.count("*").alias("pair_count"),
        F.count_if(sign_product > 0).alias("same_sign_count"),
        F.count_if(sign_product < 0).alias("opposite_sign_count"),
        correlation(F.col("earlier"), F.col("later")).alias("correlation"),
    )


def overlaps(
    binance: DataFrame, kucoin: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join persistent Binance and KuCoin runs that overlap in time for the same instrument and metric."""

    def get_persistent_runs(episodes: DataFrame, exchange: str) -> DataFrame:
        runs = episodes.where((F.col("exchange") == exchange) & is_persistent(settings))
        id_cols = [
            "name",
            instrument().alias("instrument"),
            "symbol",
            "minute_bucket",
            "run_id",
        ]
        return stage(
            runs.select(*id_cols, "run_sign", "run_start_time", "run_end_time")
        )

    pairs = overlap_join(
        get_persistent_runs(binance, BINANCE),
        get_persistent_runs(kucoin, KUCOIN),
        keys=["instrument", "name"],
        start="run_start_time",
        end="run_end_time",
        bucket=MINUTE,
    )
    overlap_start = F.greatest("left.run_start_time", "right.run_start_time")
    overlap_end = F.least("left.run_end_time", "right.run_end_time")
    return pairs.select(
        "name",
        F.col("left.symbol").alias("binanceSymbol"),
        F.col("left.minute_bucket").alias("binance_minute"),
        F.col("left.run_id").alias("binance_run_id"),
        F.col("right.symbol").alias("kucoinSymbol"),
        F.col("right.minute_bucket").alias("kucoin_minute"),
        F.col("right.run_id").alias("kucoin_run_id"),
        (overlap_end - overlap_start).alias("overlap_micro"),
        (F.col("left.run_sign") == F.col("right.run_sign")).alias("same_sign"),
    )
