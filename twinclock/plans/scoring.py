"""Score how the choice of clock affects matched pairs, and attach their timing metrics.

Pairs are passed in and returned as counted DataFrames, so duplicates multiply counts, not rows.
Every join between large tables includes a microsecond timestamp or a run ID in its join keys, so
a high-volume instrument is distributed across all tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.columns import RECEPTION, TIME, side_clock_column
from twinclock.counted import (
    COPIES,
    as_right_side,
    collapse_duplicates,
    weighted_count,
    multiply_counts,
)
from twinclock.functions.prices import gap_bps, mismatch, sign_flip
from twinclock.functions.ticks import without_hyphens
from twinclock.functions.time import floor_time
from twinclock.operators.joins import left_join_sparse
from twinclock.operators.quantiles import exact_quantile, build_weighted_points
from twinclock.plans.timing import STREAM_MINUTE_KEYS
from twinclock.settings import DEFAULT_SETTINGS, HOUR, Settings

INSTRUMENT_REGIME_KEYS = ["binanceSymbol", "regime"]
RELATIVE_MEASURES = ("d_lag_micro", "d_d_micro")
BINANCE_RECEPTION_KEYS = ["binanceReceptionTimeMicro", "binanceSymbol", "name"]
_EXTRA_TICK_KEYS = ["binanceExtractionTimeMicro", "regime"]


def partner_age(clock: str) -> Column:
    """Return the age of the KuCoin match relative to the Binance message on the given clock."""
    return F.col(side_clock_column("binance", clock)) - F.col(
        side_clock_column("kucoin", clock)
    )


def has_both_prices() -> Column:
    return F.col("kucoin_value_re").isNotNull() & F.col("kucoin_value_ext").isNotNull()


def is_mismatch() -> Column:
    """Return 1 if the two clocks matched different KuCoin prices, 0 if not, null if either is missing."""
    return mismatch(F.col("kucoin_value_re"), F.col("kucoin_value_ext"))


def clock_error() -> Column:
    """Return the gap in basis points between the KuCoin prices matched under the two clocks."""
    return gap_bps(F.col("kucoin_value_re"), F.col("kucoin_value_ext"))


def is_fresh(
    factor: Column | float, get_cadence: Callable[[str], Column] = F.col
) -> Column:
    """Check that both matches have a price and an absolute age below ``factor`` median gaps.

    ``get_cadence`` looks up the two median gaps by name; by default they are columns of the pair.
    """
    return (
        has_both_prices()
        & (F.abs(partner_age("reception")) < get_cadence("q_d_arrival_p50") * factor)
        & (
            F.abs(partner_age("extraction"))
            < get_cadence("q_d_extraction_p50") * factor
        )
    )


def _key_cadence_by_instrument(cadence: DataFrame) -> DataFrame:
    """Select the cadence columns with the same join keys as the pairs."""
    return cadence.select(
        without_hyphens().alias("binanceSymbol"),
        "regime",
        "name",
        "q_d_arrival_p50",
        "q_d_extraction_p50",
    )


def flag_fresh_pairs(
    pairs: DataFrame, cadence: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``is_fresh``, true if the pair is fresh for any matching cadence row, without fan-out."""
    median_gaps = F.struct("q_d_arrival_p50", "q_d_extraction_p50")
    cadence_sets = (
        _key_cadence_by_instrument(cadence)
        .where(F.col("name") == settings.metric)
        .groupBy(*INSTRUMENT_REGIME_KEYS)
        .agg(F.collect_set(median_gaps).alias("_cadences"))
    )
    any_fresh = F.exists(
        "_cadences", lambda row: is_fresh(settings.freshness_factor, row.getField)
    )
    return (
        pairs.join(cadence_sets, INSTRUMENT_REGIME_KEYS, "left")
        .withColumn("is_fresh", F.coalesce(any_fresh, F.lit(False)))
        .drop("_cadences")
    )


def _with_price_scores(pairs: DataFrame) -> DataFrame:
    gaps = {
        f"mid_price_dislocation_bps_{clock}": gap_bps(
            F.col(f"binance_value_{clock}"), F.col(f"kucoin_value_{clock}")
        )
        for clock in ("re", "ext")
    }
    return pairs.withColumns(gaps).withColumns(
        {
            "is_mismatch": is_mismatch(),
            "error_bps": clock_error(),
            "sign_flip": sign_flip(*map(F.col, gaps)),
        }
    )


def add_relative_timing(
    pairs: DataFrame, binance_timing: DataFrame, kucoin_timing: DataFrame
) -> DataFrame:
    """Add each side's lag and distortion to the pairs, plus the differences (Binance minus KuCoin).

    The KuCoin side is the reception match. Ticks that share a reception time join many-to-many.
    Binance is joined last, which leaves the rows partitioned by the downstream join keys.
    """

    def select_side(timing: DataFrame, exchange: str, symbol: Column) -> DataFrame:
        # Timing is partitioned by stream and minute, so deduplicating with these keys avoids a shuffle.
        return collapse_duplicates(
            timing.select(*STREAM_MINUTE_KEYS, RECEPTION, "lag_micro", "d_micro")
        ).select(
            symbol.alias("binanceSymbol"),
            "name",
            COPIES,
            F.col(RECEPTION).alias(side_clock_column(exchange, "reception")),
            F.col("lag_micro").alias(f"{exchange}_lag_micro"),
            F.col("d_micro").alias(f"{exchange}_d_micro"),
        )

    stream_keys = ["binanceSymbol", "name"]
    binance = as_right_side(select_side(binance_timing, "binance", F.col("symbol")))
    kucoin = as_right_side(select_side(kucoin_timing, "kucoin", without_hyphens()))
    with_kucoin = multiply_counts(
        left_join_sparse(pairs, kucoin, stream_keys, "kucoinReceptionTimeMicro")
    )
    with_both = multiply_counts(
        with_kucoin.join(binance, BINANCE_RECEPTION_KEYS, "left")
    )
    return with_both.withColumns(
        {
            "d_lag_micro": F.col("binance_lag_micro") - F.col("kucoin_lag_micro"),
            "d_d_micro": F.col("binance_d_micro") - F.col("kucoin_d_micro"),
        }
    )


def _join_on_binance_tick(relative: DataFrame, pairs: DataFrame, how: str) -> DataFrame:
    """Join counted rows on their Binance tick without reshuffling ``relative``."""
    right_names = {
        name: f"_{name}" for name in (*BINANCE_RECEPTION_KEYS, *_EXTRA_TICK_KEYS)
    }
    conditions = [
        F.col(name) == F.col(right_names[name]) for name in BINANCE_RECEPTION_KEYS
    ]
    # Plain equalities would become equi-join keys and force a shuffle on all five columns.
    conditions += [
        F.col(name).between(F.col(right_names[name]), F.col(right_names[name]))
        for name in _EXTRA_TICK_KEYS
    ]
    joined = relative.join(
        as_right_side(pairs).withColumnsRenamed(right_names), conditions, how
    )
    return multiply_counts(joined).drop(*right_names.values())


def compute_hourly_deciles(relative: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute approximate deciles of both timing differences per hour, instrument and regime.

    Each row of ``relative`` is weighted by the pair count of its Binance tick, with a minimum of one.
    """
    group_keys = [*INSTRUMENT_REGIME_KEYS, "name", TIME]
    # Weights need not be exact, so cast them to double to avoid overflow.
    pair_counts = pairs.groupBy(*BINANCE_RECEPTION_KEYS, *_EXTRA_TICK_KEYS).agg(
        weighted_count().cast("double").alias(COPIES)
    )
    weighted = _join_on_binance_tick(relative, pair_counts, "left")
    points = build_weighted_points(
        weighted.withColumn(TIME, floor_time(HOUR)),
        group_keys,
        {measure: F.col(measure) for measure in RELATIVE_MEASURES},
        F.col(COPIES),
    )
    values = {
        name: F.when(F.col("measure") == name, F.col("value"))
        for name in RELATIVE_MEASURES
    }
    deciles = [
        exact_quantile(measure, k / 10).alias(f"{measure}_d{k}")
        for measure in RELATIVE_MEASURES
        for k in range(1, 10)
    ]
    return points.withColumns(values).groupBy(*group_keys).agg(*deciles)


def score_fresh_pairs(
    pairs: DataFrame,
    relative: DataFrame,
    cadence: DataFrame,
    factor: float = DEFAULT_SETTINGS.freshness_factor,
) -> DataFrame:
    """Return the fresh pairs with their price gaps, clock error, flags and relative timing.

    The cadence table has no broadcast hint: Spark broadcasts it automatically if it is small enough.
    """
    side_columns = [
        f"{side}_{measure}_micro"
        for measure in ("lag", "d")
        for side in ("binance", "kucoin")
    ]
    fresh_pairs = pairs.join(
        _key_cadence_by_instrument(cadence), [*INSTRUMENT_REGIME_KEYS, "name"]
    ).where(is_fresh(factor))
    timing = relative.select(
        *BINANCE_RECEPTION_KEYS,
        *_EXTRA_TICK_KEYS,
        *RELATIVE_MEASURES,
        *side_columns,
        COPIES,
    )
    return _with_price_scores(_join_on_binance_tick(timing, fresh_pairs, "inner"))


def link_to_episodes(
    pairs: DataFrame, messages: DataFrame, episodes: DataFrame
) -> DataFrame:
    """Inner join pairs to the KuCoin episode containing their reception match, and add flags."""
    run_keys = ["minute_bucket", "run_id", "symbol", "name", "regime"]
    run_attributes = episodes.select(
        *run_keys, "run_length", "run_median_size_micro", "run_sign"
    )
    episode_messages = (
        messages.select(*run_keys, F.col(RECEPTION).alias("kucoinReceptionTimeMicro"))
        .join(run_attributes, run_keys)
        .withColumn("binanceSymbol", without_hyphens())
        .withColumnRenamed("symbol", "kucoinSymbol")
    )
    linked = pairs.join(
        episode_messages, ["kucoinReceptionTimeMicro", *INSTRUMENT_REGIME_KEYS, "name"]
    )
    return _with_price_scores(linked)
