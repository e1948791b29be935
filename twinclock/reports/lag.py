"""Extraction lag reports: distributions, spikes, backlog and stall incidents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinclock.columns import CALM, EXTRACTION, HIGH, RECEPTION, STREAM_KEY, TIME
from twinclock.functions.ticks import raw_lag
from twinclock.functions.time import floor_to
from twinclock.operators.intervals import label_overlapping_intervals
from twinclock.operators.ordered import (
    NO_HOT_KEYS,
    build_ordered_groups,
    running_aggregate,
    total,
)
from twinclock.operators.quantiles import (
    VALUES_PER_SLICE,
    exact_quantile,
    build_histogram,
)
from twinclock.operators.sliding import with_trailing_sums
from twinclock.settings import DEFAULT_SETTINGS, HOUR, MINUTE, SECOND, Settings
from twinclock.sources.schemas import WIDE_INTEGER
from twinclock.sources.scratch import stage

TAIL_QUANTILES = {
    "p50_micro": 0.5,
    "p95_micro": 0.95,
    "p99_micro": 0.99,
    "p999_micro": 0.999,
}


def compute_tail_quantiles(timing: DataFrame) -> DataFrame:
    """Compute exact lag quantiles for each exchange and regime."""
    group_keys = ["exchange", "regime"]
    total_lag = F.sum(F.col("lag_micro").cast(WIDE_INTEGER) * F.col("weight")).cast(
        "double"
    )
    return (
        build_histogram(timing, group_keys, "lag_micro")
        .groupBy(*group_keys)
        .agg(
            F.max("size").alias("message_count"),
            *[
                exact_quantile("lag_micro", p).alias(name)
                for name, p in TAIL_QUANTILES.items()
            ],
            F.max("lag_micro").alias("max_micro"),
            (total_lag / F.max("size")).alias("mean_micro"),
        )
    )


def compute_lateness_quantiles(
    ticks: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute exact quantiles of the delay from event time to reception for each exchange.

    Chunks are split by event time, so a tick delayed by more than the chunk length may not be
    visible when the ticks received just after it are processed.
    """
    delay, weight = F.col("delay"), F.col("weight")
    delays = ticks.withColumn("delay", F.col(RECEPTION) - F.unix_micros(TIME))
    return (
        build_histogram(delays, ["exchange"], "delay")
        .groupBy("exchange")
        .agg(
            F.sum(weight).alias("tick_count"),
            F.sum(F.when(delay < 0, weight).otherwise(0)).alias("early_count"),
            F.sum(F.when(delay > settings.chunk, weight).otherwise(0)).alias(
                "beyond_chunk_count"
            ),
            *[
                exact_quantile("delay", p).alias(name)
                for name, p in TAIL_QUANTILES.items()
            ],
            F.max(delay).alias("max_micro"),
        )
    )


def build_lag_heatmap(timing: DataFrame) -> DataFrame:
    """Build a lag histogram per exchange and minute, with buckets starting at 0, 1, 2, 4, etc."""
    highest_bit = F.expr("shiftleft(1L, length(bin(lag_micro)) - 1)")
    bucket = F.least(highest_bit, F.col("lag_micro")).alias("bucket_low_micro")
    # Each window partition has at most 64 rows, one per bucket.
    minute_window = Window.partitionBy("exchange", "minute_bucket")
    message_sum = F.sum("message_count")
    cumulative_share = message_sum.over(
        minute_window.orderBy("bucket_low_micro")
    ) / message_sum.over(minute_window)
    return (
        timing.groupBy("exchange", "minute_bucket", bucket)
        .agg(F.count("*").alias("message_count"))
        .withColumn("cumulative_share", cumulative_share)
    )


def detect_lag_spikes(
    timing: DataFrame, window: int = MINUTE, factor: int = 10, min_baseline: int = 10
) -> DataFrame:
    """Return messages whose lag exceeds ``factor`` times their stream's trailing-window mean."""
    lag = F.col("lag_micro")
    baseline_count = F.col("baseline_count")
    baselines = with_trailing_sums(
        timing.select(*STREAM_KEY, RECEPTION, lag),
        STREAM_KEY,
        RECEPTION,
        window,
        {"baseline_count": F.lit(1), "baseline_sum": lag},
    )
    exceeds_threshold = (
        lag.cast(WIDE_INTEGER) * baseline_count
        > F.col("baseline_sum").cast(WIDE_INTEGER) * factor
    )
    return (
        baselines.where((baseline_count >= min_baseline) & exceeds_threshold)
        .withColumn("baseline_mean_micro", F.col("baseline_sum") / baseline_count)
        .drop("baseline_sum")
    )


def compute_regime_shift(timing: DataFrame) -> DataFrame:
    """Compare each stream's lag across regimes: counts, medians and Kolmogorov-Smirnov distance."""
    regimes = (CALM, HIGH)
    counts = timing.groupBy("lag_micro", *STREAM_KEY).agg(
        *[F.count_if(F.col("regime") == regime).alias(regime) for regime in regimes]
    )
    stream_groups = build_ordered_groups(
        counts, STREAM_KEY, ["lag_micro"], bucket=VALUES_PER_SLICE, crowd=NO_HOT_KEYS
    )
    ranked = stream_groups.scan(
        **{
            f"{regime}_rank": running_aggregate(F.sum, F.col(regime))
            for regime in regimes
        },
        **{f"{regime}_size": total(F.col(regime)) for regime in regimes},
    ).rows
    rank_size_cols = {
        regime: (f"{regime}_rank", f"{regime}_size") for regime in regimes
    }
    cdf_distance = F.abs(
        F.try_divide(*rank_size_cols[CALM]) - F.try_divide(*rank_size_cols[HIGH])
    )
    return ranked.groupBy(*STREAM_KEY).agg(
        *[F.sum(regime).alias(f"{regime}_count") for regime in regimes],
        *[
            exact_quantile("lag_micro", 0.5, *rank_size_cols[regime]).alias(
                f"{regime}_median_micro"
            )
            for regime in regimes
        ],
        F.max(cdf_distance).alias("ks_distance"),
    )


def compute_extraction_backlog(ticks: DataFrame) -> DataFrame:
    """Count the ticks waiting for extraction, per exchange and second."""
    queue_events = F.array(
        F.struct(F.col(RECEPTION).alias("at"), F.lit(True).alias("arrives")),
        F.struct(F.col(EXTRACTION).alias("at"), F.lit(False).alias("arrives")),
    )
    event_counts = (
        ticks.where(raw_lag() > 0)
        .select("exchange", F.inline(queue_events))
        .groupBy("at", "exchange")
        .agg(
            F.count_if("arrives").alias("received_count"),
            F.count_if(~F.col("arrives")).alias("extracted_count"),
        )
        .withColumn("second", floor_to(F.col("at"), SECOND))
    )
    net_change = F.col("received_count") - F.col("extracted_count")
    # Each group has at most a million rows (one per microsecond), regardless of tick volume.
    second_groups = build_ordered_groups(
        event_counts, ["second", "exchange"], ["at"], crowd=NO_HOT_KEYS
    )
    # The opening backlog counts towards the peak unless an event falls exactly on the second's start.
    opening_rise = F.when(F.min("at") > F.col("second"), 0)
    per_second_stats = (
        second_groups.scan(rise=running_aggregate(F.sum, net_change))
        .rows.groupBy("second", "exchange")
        .agg(
            F.sum("received_count").alias("received_count"),
            F.sum("extracted_count").alias("extracted_count"),
            F.greatest(F.max("rise"), opening_rise).alias("peak_rise"),
        )
    )
    exchange_groups = build_ordered_groups(
        stage(per_second_stats),
        ["exchange"],
        ["second"],
        bucket=HOUR,
        crowd=NO_HOT_KEYS,
    )
    return exchange_groups.scan(
        end_backlog=running_aggregate(F.sum, net_change)
    ).rows.select(
        "exchange",
        F.timestamp_micros("second").alias("second_start"),
        "received_count",
        "extracted_count",
        (F.col("end_backlog") - net_change + F.col("peak_rise")).alias("peak_backlog"),
        "end_backlog",
    )


def detect_stall_incidents(
    ticks: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find continuous intervals in which an exchange had at least one stalled tick queued.

    Stalled ticks received within ``stall_lag`` of each other always overlap, so they are
    pre-aggregated by symbol and time bucket of that length before the intervals are merged.
    """
    time_bucket = floor_to(F.col(RECEPTION), settings.stall_lag).alias("cell")
    intervals = (
        ticks.where(raw_lag() >= settings.stall_lag)
        .groupBy(time_bucket, "exchange", "symbol")
        .agg(
            F.min(RECEPTION).alias("start"),
            F.max(EXTRACTION).alias("end"),
            F.count("*").alias("ticks"),
            F.max(raw_lag()).alias("lag"),
        )
    )
    return (
        label_overlapping_intervals(
            intervals, ["exchange"], "start", F.col("end"), "start_micro", bucket=MINUTE
        )
        .groupBy("exchange", "start_micro")
        .agg(
            F.max("end").alias("end_micro"),
            F.sum("ticks").alias("message_count"),
            F.count_distinct("symbol").alias("symbol_count"),
            F.max("lag").alias("max_lag_micro"),
        )
    )
