"""Tick-by-tick realized variances and covariance of two asynchronous price series.

This is the estimator of Hayashi and Yoshida, "On Covariance Estimation of Non-synchronously
Observed Diffusion Processes", 2005: the sum of the products of all returns that overlap in time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.columns import BINANCE, EXTRACTION, KUCOIN, RECEPTION
from twinclock.functions.prices import gap_bps
from twinclock.functions.ticks import instrument, is_matchable
from twinclock.functions.time import regime
from twinclock.operators.ordered import (
    last_non_null,
    build_ordered_groups,
    previous_value,
)
from twinclock.plans.messages import get_price_messages
from twinclock.reports.prices import explode_by_clock
from twinclock.settings import DEFAULT_SETTINGS, MINUTE, Settings
from twinclock.sources.scratch import stage

_SERIES_KEYS = ["clock", "normalizedSymbol", "regime"]
_EXCHANGE_BY_SIDE = {"binance": BINANCE, "kucoin": KUCOIN}


def _align_prices(ticks: DataFrame, settings: Settings) -> DataFrame:
    """Pivot to one row per series and timestamp, with each exchange's latest price at that timestamp."""
    messages = get_price_messages(ticks.where(is_matchable(settings.metric)), settings)
    labelled = messages.where(F.col(EXTRACTION).isNotNull()).withColumns(
        {"normalizedSymbol": instrument(), "regime": regime(settings.regime_cut)}
    )
    message = F.struct("sequence", RECEPTION, "symbol", "value")
    latest_prices = [
        F.max(F.when(F.col("exchange") == exchange, message))["value"].alias(side)
        for side, exchange in _EXCHANGE_BY_SIDE.items()
    ]
    return explode_by_clock(labelled).groupBy("at", *_SERIES_KEYS).agg(*latest_prices)


def _return_bps(side: str) -> Column:
    return gap_bps(F.col(side), F.col(f"{side}_before"))


def compute_realized_covariance(
    ticks: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the exchanges' realized variances, covariance and correlation for each clock.

    Once both series have started, each interval between consecutive timestamps falls within one
    return per series: the next one to end. Any two overlapping returns share exactly one such
    interval. A forward scan therefore computes the returns and a backward scan pairs them, which
    avoids a join regardless of their duration.
    """
    forward_filled = (
        build_ordered_groups(
            stage(_align_prices(ticks, settings)), _SERIES_KEYS, ["at"], bucket=MINUTE
        )
        .scan(
            **{f"{side}_now": last_non_null(F.col(side)) for side in _EXCHANGE_BY_SIDE}
        )
        .scan(
            **{
                f"{side}_before": previous_value(F.col(f"{side}_now"))
                for side in _EXCHANGE_BY_SIDE
            }
        )
    )
    returns = forward_filled.rows.select(
        *_SERIES_KEYS,
        (-F.col("at")).alias("back"),
        (
            F.col("binance_before").isNotNull() & F.col("kucoin_before").isNotNull()
        ).alias("begun"),
        *[_return_bps(side).alias(side) for side in _EXCHANGE_BY_SIDE],
    )
    backward_filled = build_ordered_groups(
        stage(returns), _SERIES_KEYS, ["back"], bucket=MINUTE
    ).scan(**{f"{side}_next": last_non_null(F.col(side)) for side in _EXCHANGE_BY_SIDE})
    return_product = F.when(
        F.col("begun"), F.col("binance_next") * F.col("kucoin_next")
    )
    stddev_product = F.sqrt(F.col("binance_variance") * F.col("kucoin_variance"))
    return (
        backward_filled.rows.groupBy(*_SERIES_KEYS)
        .agg(
            *[
                F.count(side).alias(f"{side}_return_count")
                for side in _EXCHANGE_BY_SIDE
            ],
            *[
                F.sum(F.col(side) * F.col(side)).alias(f"{side}_variance")
                for side in _EXCHANGE_BY_SIDE
            ],
            F.coalesce(F.sum(return_product), F.lit(0.0)).alias("covariance"),
        )
        .where("binance_return_count > 0 AND kucoin_return_count > 0")
        .withColumn("correlation", F.try_divide("covariance", stddev_product))
    )
