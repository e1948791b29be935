"""Audits of instrument coverage, cadence data and row counts across pipeline stages."""

from collections.abc import Mapping
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinclock.columns import BINANCE, KUCOIN, RECEPTION
from twinclock.counted import COPIES, weighted_count
from twinclock.functions.ticks import instrument, is_matchable, without_hyphens
from twinclock.functions.time import during, regime
from twinclock.operators.joins import union_all
from twinclock.plans.scoring import INSTRUMENT_REGIME_KEYS
from twinclock.settings import DEFAULT_SETTINGS, Settings

_MEDIAN_GAP_COLUMNS = {"arrival": "q_d_arrival_p50", "extraction": "q_d_extraction_p50"}


def _filter_valid_cadence(cadence: DataFrame) -> DataFrame:
    return cadence.where(
        "q_d_arrival_p50 IS NOT NULL AND q_d_extraction_p50 IS NOT NULL"
    )


def summarize_instruments(
    ticks: DataFrame, cadence: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each instrument's ticks per exchange, KuCoin symbol variants and regimes with cadence data."""
    is_kucoin = F.col("exchange") == KUCOIN
    symbol_counts = (
        ticks.where(is_matchable(settings.metric))
        .groupBy("exchange", "symbol")
        .agg(F.count("*").alias("ticks"))
    )
    instrument_counts = symbol_counts.groupBy(
        instrument().alias("normalizedSymbol")
    ).agg(
        F.sum(F.when(is_kucoin, 0).otherwise(F.col("ticks"))).alias("binance_count"),
        F.sum(F.when(is_kucoin, F.col("ticks")).otherwise(0)).alias("kucoin_count"),
        F.count_if(is_kucoin).alias("kucoin_symbol_count"),
        F.when(F.bool_and(is_kucoin), "kucoin_only")
        .when(F.bool_or(is_kucoin), "both")
        .otherwise("binance_only")
        .alias("coverage"),
    )
    regime_counts = (
        _filter_valid_cadence(cadence)
        .where(F.col("name") == settings.metric)
        .groupBy(without_hyphens().alias("normalizedSymbol"))
        .agg(F.count_distinct("regime").alias("cadence_regime_count"))
    )
    return instrument_counts.join(regime_counts, "normalizedSymbol", "left").fillna(
        {"cadence_regime_count": 0}
    )


def audit_cadence(
    measured: DataFrame, cadence: DataFrame, tolerance: float = 2
) -> DataFrame:
    """Compare the supplied median gaps, which set the freshness thresholds, with the measured ones.

    An entry is ``too_strict`` or ``too_lax`` if a gap differs by more than a factor of ``tolerance``.
    For ``conflicting`` entries, the maximum gaps are reported.
    """
    join_keys = ["symbol", "name", "regime"]
    supplied_gaps = {
        clock: F.col(f"supplied_{clock}_p50") for clock in _MEDIAN_GAP_COLUMNS
    }
    supplied = (
        _filter_valid_cadence(cadence)
        .groupBy(*join_keys)
        .agg(
            F.count_distinct(*_MEDIAN_GAP_COLUMNS.values()).alias("versions"),
            *[
                F.max(gap).alias(f"supplied_{clock}_p50")
                for clock, gap in _MEDIAN_GAP_COLUMNS.items()
            ],
        )
    )
    too_strict = [
        supplied_gaps[clock] * tolerance < F.col(gap)
        for clock, gap in _MEDIAN_GAP_COLUMNS.items()
    ]
    too_lax = [
        supplied_gaps[clock] > F.col(gap) * tolerance
        for clock, gap in _MEDIAN_GAP_COLUMNS.items()
    ]
    finding = (
        F.when(F.col("versions").isNull(), "missing")
        .when(F.col("versions") > 1, "conflicting")
        .when(F.col("gap_count").isNull(), "unmeasured")
        .when(or_(*too_strict), "too_strict")
        .when(or_(*too_lax), "too_lax")
        .otherwise("agrees")
    )
    return measured.join(supplied, join_keys, "full").select(
        *join_keys,
        F.coalesce("gap_count", F.lit(0)).alias("gap_count"),
        *[
            F.col(gap).alias(f"measured_{clock}_p50")
            for clock, gap in _MEDIAN_GAP_COLUMNS.items()
        ],
        *supplied_gaps.values(),
        finding.alias("finding"),
    )


def count_rows_by_stage(
    ticks: DataFrame,
    tables: Mapping[str, DataFrame],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count Binance messages, Binance ticks and each table's weighted rows per instrument and regime."""
    is_binance_metric = (F.col("exchange") == BINANCE) & (
        F.col("name") == settings.metric
    )
    input_counts = (
        ticks.where(is_binance_metric & during(settings.matching))
        .withColumns(
            {"binanceSymbol": F.col("symbol"), "regime": regime(settings.regime_cut)}
        )
        .groupBy(*INSTRUMENT_REGIME_KEYS)
        .agg(
            F.count_distinct("sequence", RECEPTION).alias("message_count"),
            F.count("*").alias("tick_count"),
        )
    )
    tagged = union_all(
        df.select(*INSTRUMENT_REGIME_KEYS, COPIES, F.lit(name).alias("table"))
        for name, df in tables.items()
    )
    output_counts = tagged.groupBy(*INSTRUMENT_REGIME_KEYS).agg(
        *[
            weighted_count(F.col("table") == name).alias(f"{name}_rows")
            for name in tables
        ]
    )
    return input_counts.join(output_counts, INSTRUMENT_REGIME_KEYS, "left").fillna(0)
