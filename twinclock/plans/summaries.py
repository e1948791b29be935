"""Per-stream summaries of timing and episodes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.columns import CALM, STREAM_KEY, TIME
from twinclock.functions.shapes import explode_variants
from twinclock.functions.time import timestamp_at
from twinclock.operators.quantiles import (
    approximate_quantiles,
    exact_quantile,
    build_histogram,
)
from twinclock.plans.timing import VALID
from twinclock.settings import DEFAULT_SETTINGS, SECOND, Settings

STREAM_REGIME_KEYS = (*STREAM_KEY, "regime")


def is_persistent(settings: Settings) -> Column:
    return F.col("run_length") >= settings.persistent_length


def summarize_run_length_spread(
    episodes: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    count: Column | None = None,
) -> DataFrame:
    """Compute exact cross-stream quantiles of the median and p95 persistent run length.

    Streams are weighted equally, regardless of run count. The histograms need no bucketing, since
    n messages yield at most sqrt(2n) distinct run lengths. For pre-aggregated input, ``count`` is
    the aggregate expression used to count runs.
    """
    group_keys = ["regime", "run_sign"]
    persistent_runs = episodes.where(is_persistent(settings))
    stream_stats = (
        build_histogram(
            persistent_runs,
            [*STREAM_KEY, *group_keys],
            "run_length",
            count=count,
            bucket=None,
        )
        .groupBy(*STREAM_KEY, *group_keys)
        .agg(
            exact_quantile("run_length", 0.5).alias("p50"),
            exact_quantile("run_length", 0.95).alias("p95"),
            F.max("size").alias("runs"),
        )
    )
    stats = {stat: {"length": F.col(stat)} for stat in ("p50", "p95")}
    unpivoted = stream_stats.select(
        *group_keys, "runs", explode_variants("figure", stats)
    )
    histogram = build_histogram(
        unpivoted,
        [*group_keys, "figure"],
        "length",
        F.sum("runs").alias("runs"),
        bucket=None,
    ).withColumns(
        {name: F.when(F.col("figure") == name, F.col("length")) for name in stats}
    )
    return histogram.groupBy(
        timestamp_at(settings.session.start).alias(TIME), *group_keys
    ).agg(
        *[
            exact_quantile(stat, p)
            .cast("double")
            .alias(f"persistent_run_length_{stat}_{suffix}")
            for stat in stats
            for suffix, p in (("q05", 0.05), ("q95", 0.95))
        ],
        F.max("size").alias("n_streams"),
        F.sum(F.when(F.col("figure") == "p50", F.col("runs"))).alias(
            "persistent_episode_count"
        ),
    )


def _regime_seconds(settings: Settings) -> Column:
    session = settings.session
    cutoff = min(max(settings.regime_cut, session.start), session.end)
    calm_seconds = (cutoff - session.start) / SECOND
    high_seconds = (session.end - cutoff) / SECOND
    return F.when(F.col("regime") == CALM, calm_seconds).otherwise(high_seconds)


def _aggregate_lag_metrics(timing: DataFrame, settings: Settings) -> DataFrame:
    lag_quantiles = approximate_quantiles(F.col("lag_micro"), [0.5, 0.95])
    return timing.groupBy(*STREAM_REGIME_KEYS).agg(
        F.min(TIME).alias(TIME),
        F.count("*").alias("message_count"),
        F.try_divide(F.count("*"), _regime_seconds(settings)).alias(
            "message_rate_per_second"
        ),
        lag_quantiles[0].alias("median_d0_micro"),
        lag_quantiles[1].alias("p95_d0_micro"),
        F.avg("lag_micro").alias("mean_d0_micro"),
    )


def run_total_aggregates(settings: Settings, run_count: Column) -> list[Column]:
    """Return aggregates for runs of one sign. Each row represents ``run_count`` equal-length runs."""
    message_count = run_count * F.col("run_length")
    persistent = is_persistent(settings)
    persistent_message_count = F.sum(F.when(persistent, message_count).otherwise(0))
    return [
        F.when(F.col("run_sign") < 0, "compression")
        .otherwise("stretching")
        .alias("run_type"),
        F.sum(run_count).alias("episode_count"),
        (persistent_message_count / F.sum(message_count)).alias("persistent_run_share"),
        F.sum(message_count).alias("total_run_transitions"),
        persistent_message_count.alias("persistent_run_transitions"),
        F.sum(F.when(persistent, run_count).otherwise(0)).alias(
            "persistent_episode_count"
        ),
    ]


def _aggregate_episode_metrics(episodes: DataFrame, settings: Settings) -> DataFrame:
    persistent = is_persistent(settings)
    length_quantiles = approximate_quantiles(F.col("run_length"), [0.5, 0.95])
    size_aggs = []
    for kind, condition in (
        ("persistent", persistent),
        ("non_persistent", ~persistent),
    ):
        size = F.when(condition, F.col("run_median_size_micro"))
        size_aggs.append(
            approximate_quantiles(size, [0.5])[0].alias(f"median_{kind}_run_size_micro")
        )
        size_aggs.append(F.stddev_samp(size).alias(f"std_{kind}_run_size_micro"))
    return episodes.groupBy(*STREAM_REGIME_KEYS, "run_sign").agg(
        length_quantiles[1].alias("p95_run_length"),
        length_quantiles[0].alias("median_run_length"),
        *run_total_aggregates(settings, F.lit(1)),
        *size_aggs,
    )


def summarize_streams(
    timing: DataFrame, episodes: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute rate, lag and episode metrics per stream, regime and sign.

    The rate and lag columns repeat for both signs, so they must not be summed. A stream without
    episodes keeps one row, with null episode columns.
    """
    return _aggregate_lag_metrics(timing, settings).join(
        _aggregate_episode_metrics(episodes, settings), list(STREAM_REGIME_KEYS), "left"
    )


def measure_cadence(timing: DataFrame) -> DataFrame:
    """Compute the exact median gap between consecutive messages for each clock."""
    group_keys = ["symbol", "name", "regime"]
    gap_variants = {
        "q_d_arrival_p50": {"gap": F.col("reception_gap")},
        "q_d_extraction_p50": {"gap": F.col("reception_gap") + F.col("d_micro")},
    }
    gaps = timing.where(F.col("d_status") == VALID).select(
        *group_keys, explode_variants("median", gap_variants)
    )
    histogram = build_histogram(gaps, [*group_keys, "median"], "gap").withColumns(
        {name: F.when(F.col("median") == name, F.col("gap")) for name in gap_variants}
    )
    return histogram.groupBy(*group_keys).agg(
        *[
            exact_quantile(name, 0.5).cast("double").alias(name)
            for name in gap_variants
        ],
        F.max("size").alias("gap_count"),
    )
