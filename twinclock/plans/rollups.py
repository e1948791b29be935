"""Incremental summaries of all data stored in a folder, reprocessing only changed hours.

Stream summary rows cover all stored periods. They are merged from hourly partial aggregates:
counts, moments, exact run-length histograms and quantile sketches. Deciles are stored per hour,
and only the hours affected by a change are recomputed.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinclock.columns import TIME
from twinclock.functions.time import during_any, floor_to
from twinclock.operators.quantiles import exact_quantile
from twinclock.plans.analysis import SummaryUpdate, get_regime_periods
from twinclock.plans.scoring import BINANCE_RECEPTION_KEYS, compute_hourly_deciles
from twinclock.plans.summaries import (
    STREAM_REGIME_KEYS,
    is_persistent,
    run_total_aggregates,
    summarize_run_length_spread,
)
from twinclock.settings import (
    ALL_TIME,
    HOUR,
    SECOND,
    Period,
    Settings,
    bounding_period,
    merge_periods,
)
from twinclock.sources.buckets import read_counted
from twinclock.sources.partials import PartialAggregate, get_hour_fingerprints
from twinclock.sources.tables import Table
from twinclock.sources.zones import CLOCK_BITS, ZoneMap

# A KLL sketch is exact up to this many values, with a 0.2% rank error beyond that.
_LAG_SKETCH_SIZE = 1600
_BINANCE_TICK_KEYS = ["binanceReceptionTimeMicro", "binanceSymbol"]


def _aggregate_hourly_lags(timing: DataFrame) -> DataFrame:
    return timing.groupBy("hour", *STREAM_REGIME_KEYS).agg(
        F.min(TIME).alias(TIME),
        F.count("*").alias("messages"),
        F.sum(F.col("lag_micro").cast("double")).alias("total_lag"),
        F.kll_sketch_agg_bigint("lag_micro", _LAG_SKETCH_SIZE).alias("lags"),
    )


def _aggregate_hourly_runs(episodes: DataFrame) -> DataFrame:
    """Aggregate runs by hour and length, so that any persistence threshold can be applied later."""
    size = F.col("run_median_size_micro")
    return episodes.groupBy("hour", *STREAM_REGIME_KEYS, "run_sign", "run_length").agg(
        F.count("*").alias("runs"),
        F.avg(size).alias("mean_size"),
        F.var_pop(size).alias("size_variance"),
        F.kll_sketch_agg_double(size, _LAG_SKETCH_SIZE).alias("sizes"),
    )


LAG_PARTIALS = PartialAggregate("lags", _aggregate_hourly_lags)
RUN_PARTIALS = PartialAggregate("runs", _aggregate_hourly_runs)
PAIR_ZONE_MAP = ZoneMap(
    lambda: F.col("binanceSymbol"), {"binanceReceptionTimeMicro": CLOCK_BITS}
)


def _merge_lag_partials(
    partials: DataFrame, regime_periods: Mapping[str, Sequence[Period]]
) -> DataFrame:
    regime_seconds = [
        F.when(
            F.col("regime") == regime,
            sum(period.end - period.start for period in periods) / SECOND,
        )
        for regime, periods in regime_periods.items()
    ]
    lag_sketch = F.kll_merge_agg_bigint("lags", _LAG_SKETCH_SIZE)
    message_count = F.sum("messages")
    return partials.groupBy(*STREAM_REGIME_KEYS).agg(
        F.min(TIME).alias(TIME),
        message_count.alias("message_count"),
        F.try_divide(message_count, F.coalesce(*regime_seconds)).alias(
            "message_rate_per_second"
        ),
        F.kll_sketch_get_quantile_bigint(lag_sketch, F.lit(0.5))
        .cast("double")
        .alias("median_d0_micro"),
        F.kll_sketch_get_quantile_bigint(lag_sketch, F.lit(0.95))
        .cast("double")
        .alias("p95_d0_micro"),
        (F.sum("total_lag") / message_count).alias("mean_d0_micro"),
    )


def _run_size_aggregates(kind: str, condition: Column) -> list[Column]:
    run_count, sum_of_squares = (
        F.sum(F.when(condition, F.col(name))) for name in ("runs", "squares")
    )
    size_sketch = F.kll_merge_agg_double(
        F.when(condition, F.col("sizes")), _LAG_SKETCH_SIZE
    )
    median = F.when(
        run_count > 0, F.kll_sketch_get_quantile_double(size_sketch, F.lit(0.5))
    )
    return [
        median.alias(f"median_{kind}_run_size_micro"),
        F.sqrt(F.try_divide(sum_of_squares, run_count - 1)).alias(
            f"std_{kind}_run_size_micro"
        ),
    ]


def _merge_run_partials(partials: DataFrame, settings: Settings) -> DataFrame:
    group_keys = [*STREAM_REGIME_KEYS, "run_sign"]
    run_count = F.col("runs")
    persistent = is_persistent(settings)
    group_window = Window.partitionBy(*group_keys)
    persistence_window = Window.partitionBy(*group_keys, persistent)
    # Center the squares on the pooled mean rather than zero to avoid catastrophic cancellation.
    pooled_mean = F.sum(run_count * F.col("mean_size")).over(
        persistence_window
    ) / F.sum(run_count).over(persistence_window)
    ranked = partials.withColumns(
        {
            "rank": F.sum(run_count).over(group_window.orderBy("run_length")),
            "size": F.sum(run_count).over(group_window),
            "squares": run_count
            * (F.col("size_variance") + (F.col("mean_size") - pooled_mean) ** 2),
        }
    )
    return ranked.groupBy(*group_keys).agg(
        exact_quantile("run_length", 0.95).cast("double").alias("p95_run_length"),
        exact_quantile("run_length", 0.5).cast("double").alias("median_run_length"),
        *run_total_aggregates(settings, run_count),
        *_run_size_aggregates("persistent", persistent),
        *_run_size_aggregates("non_persistent", ~persistent),
    )


def revise_stream_metrics(
    settings: Settings, _: dict, timing: Table, episodes: Table
) -> SummaryUpdate:
    """Compute per-stream metrics over all stored periods. Rates are per second of those periods."""
    lag_metrics = _merge_lag_partials(
        LAG_PARTIALS.read(timing), get_regime_periods(timing)
    )
    run_metrics = _merge_run_partials(RUN_PARTIALS.read(episodes), settings)
    return SummaryUpdate(
        lag_metrics.join(run_metrics, list(STREAM_REGIME_KEYS), "left")
    )


def compute_window_stream_metrics(
    settings: Settings, window: Period, timing: Table, episodes: Table
) -> DataFrame:
    """Compute per-stream metrics for one window. Rates are per second of stored data within it."""
    regime_periods = {
        regime: [overlap for period in periods if (overlap := period.within(window))]
        for regime, periods in get_regime_periods(timing).items()
    }
    lag_metrics = _merge_lag_partials(
        LAG_PARTIALS.within(timing, window), regime_periods
    )
    run_metrics = _merge_run_partials(RUN_PARTIALS.within(episodes, window), settings)
    return lag_metrics.join(run_metrics, list(STREAM_REGIME_KEYS), "left")


def revise_run_quantiles(settings: Settings, _: dict, episodes: Table) -> SummaryUpdate:
    """Compute the exact run-length spread over all stored periods, timestamped at the earliest start."""
    stored_period = bounding_period(
        period
        for periods in get_regime_periods(episodes).values()
        for period in periods
    )
    rollup_settings = replace(settings, session=stored_period)
    return SummaryUpdate(
        summarize_run_length_spread(
            RUN_PARTIALS.read(episodes), rollup_settings, F.sum("runs")
        )
    )


def _hours_to_periods(hour_starts: Iterable[int]) -> list[Period]:
    return merge_periods(Period(start, start + HOUR) for start in hour_starts)


def _read_counted_in_periods(table: Table, periods: Sequence[Period]) -> DataFrame:
    return read_counted(table, BINANCE_RECEPTION_KEYS, periods).where(
        during_any(periods)
    )


def _prefilter_pairs_by_tick(pairs: Table, df: DataFrame) -> DataFrame:
    """Use the zone map to read a superset of the pairs that share a Binance tick with ``df``."""
    return _read_counted_in_periods(
        pairs,
        PAIR_ZONE_MAP.periods(
            pairs, _BINANCE_TICK_KEYS[0], df.select(*_BINANCE_TICK_KEYS), ALL_TIME
        ),
    )


def _find_linked_hours(pairs: Table, hours: Sequence[Period]) -> list[list[int]]:
    """Return ``[hour, other_hour]`` links from ``hours`` to any hour that shares a Binance tick."""
    if not hours or len(pairs.hours()) < 2:
        return []
    source_pairs = _read_counted_in_periods(pairs, hours)
    hour = floor_to(F.unix_micros(TIME), HOUR)
    source_ticks = source_pairs.select(
        *_BINANCE_TICK_KEYS, hour.alias("here")
    ).distinct()
    candidate_ticks = (
        _prefilter_pairs_by_tick(pairs, source_pairs)
        .select(*_BINANCE_TICK_KEYS, hour.alias("there"))
        .distinct()
    )
    linked = (
        source_ticks.join(candidate_ticks, _BINANCE_TICK_KEYS)
        .where("here != there")
        .select("here", "there")
    )
    return sorted(map(list, linked.distinct().collect()))


def revise_deciles(
    _: Settings, memo: dict, pairs: Table, relative: Table
) -> SummaryUpdate:
    """Recompute deciles for the hours whose files changed since the state saved in ``memo``.

    Each row is weighted by the pair count of its Binance tick, whose duplicates may fall in another
    hour. Hours that share a tick, or previously did, are therefore recomputed together.
    """
    fingerprints = {
        (hour.start, fingerprint)
        for table in (pairs, relative)
        for hour, fingerprint in get_hour_fingerprints(table).items()
    }
    changed_hours = {
        start for start, _ in fingerprints ^ set(map(tuple, memo.get("labels", [])))
    }
    old_links = memo.get("links", [])
    new_links = _find_linked_hours(pairs, _hours_to_periods(changed_hours))
    affected_links = [
        link for link in old_links + new_links if changed_hours.intersection(link)
    ]
    affected_periods = _hours_to_periods(changed_hours.union(*affected_links))
    relative_df = _read_counted_in_periods(relative, affected_periods)
    links = [link for link in old_links if changed_hours.isdisjoint(link)] + new_links
    deciles = compute_hourly_deciles(
        relative_df, _prefilter_pairs_by_tick(pairs, relative_df)
    )
    return SummaryUpdate(
        deciles, affected_periods, {"labels": sorted(fingerprints), "links": links}
    )
