"""Regression of lag on feed load, and lag forecasting."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.columns import RECEPTION, TIME
from twinclock.functions.statistics import correlation, slope
from twinclock.functions.time import floor_to
from twinclock.models.linear import TRAIN, fit_linear_predictor, split_by_time
from twinclock.operators.ordered import (
    NO_HOT_KEYS,
    build_ordered_groups,
    previous_value,
    running_aggregate,
)
from twinclock.settings import DEFAULT_SETTINGS, HOUR, SECOND, Settings
from twinclock.sources.scratch import stage_lookup, stage

# Prior weight: at this many active seconds, a symbol's mean and the feed mean are weighted equally.
_PRIOR_SECONDS = 3
# Time constant for the exponential decay of an earlier second's congestion signal.
_RECENCY_TIME_SCALE = 5 * SECOND


def fit_load_model(timing: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log lag on log feed load, per symbol and regime.

    The load is the number of ticks that the whole exchange received in the same second.
    """
    df = timing.withColumn("second", floor_to(F.col(RECEPTION), SECOND))
    loads = stage_lookup(
        df.groupBy("second", "exchange").agg(F.log(F.count("*")).alias("x"))
    )
    x, y = F.col("x"), F.log1p("lag_micro")
    return (
        df.join(loads, ["second", "exchange"])
        .groupBy("exchange", "symbol", "regime")
        .agg(
            F.count("*").alias("message_count"),
            (F.avg(y) - slope(x, y) * F.avg(x)).alias("intercept"),
            slope(x, y).alias("slope"),
            (correlation(x, y) ** 2).alias("r_squared"),
        )
    )


def _with_history(
    per_second_df: DataFrame, keys: list[str], output_column: str
) -> DataFrame:
    """Add a struct column of statistics over the strictly earlier seconds of each group."""
    actual = F.col("actual")
    # No hot keys: a group's hourly bucket holds at most one row per second.
    groups = build_ordered_groups(
        per_second_df, keys, ["second"], bucket=HOUR, crowd=NO_HOT_KEYS
    )
    aggregates = {
        "last": previous_value(actual),
        "last_second": previous_value(F.col("second")),
        "sum": running_aggregate(F.sum, actual, inclusive=False),
        "count": running_aggregate(F.sum, F.lit(1), inclusive=False),
    }
    return (
        groups.scan(**aggregates)
        .rows.withColumn(output_column, F.struct(*aggregates))
        .drop(*aggregates)
    )


def _forecast_features() -> list[Column]:
    symbol, feed = F.col("own"), F.col("feed")
    feed_mean = feed["sum"] / feed["count"]
    symbol_mean = (symbol["sum"] + _PRIOR_SECONDS * feed_mean) / (
        symbol["count"] + _PRIOR_SECONDS
    )

    def recency_weight(history: Column) -> Column:
        return F.exp((history["last_second"] - F.col("second")) / _RECENCY_TIME_SCALE)

    return [
        symbol["last"],
        symbol_mean,
        recency_weight(symbol),
        recency_weight(symbol) * (symbol["last"] - symbol_mean),
        recency_weight(feed) * (feed["last"] - feed_mean),
    ]


def forecast_lag(timing: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Predict each symbol's mean log lag per active second, using only earlier seconds.

    A single ridge regression, shared by all symbols, predicts the change from the previous value.
    It uses the symbol's long-run mean and the recency-weighted deviations of the symbol and the
    feed from their means.
    """
    second = floor_to(F.unix_micros(TIME), SECOND).alias("second")
    actual = F.avg(F.log1p("lag_micro")).alias("actual")
    symbol_lags = stage(timing.groupBy(second, "exchange", "symbol").agg(actual))
    feed_lags = symbol_lags.groupBy("second", "exchange").agg(
        F.avg("actual").alias("actual")
    )
    examples = stage(
        _with_history(symbol_lags, ["exchange", "symbol"], "own")
        .where(F.col("own.last").isNotNull())
        .join(
            _with_history(feed_lags, ["exchange"], "feed").drop("actual"),
            ["second", "exchange"],
        )
        .withColumns(
            {
                "second_start": F.timestamp_micros("second"),
                "previous": F.col("own.last"),
            }
        )
        .withColumn("split", split_by_time("second_start", settings))
    )
    train_df = examples.where(F.col("split") == TRAIN)
    predicted = F.col("previous")
    if not train_df.isEmpty():
        estimator = LinearRegression(regParam=0.01, solver="normal")
        change = F.col("actual") - F.col("previous")
        predicted += fit_linear_predictor(
            estimator, train_df, _forecast_features(), change
        )
    columns = ["exchange", "symbol", "second_start", "split", "actual", "previous"]
    return examples.select(*columns, predicted.alias("predicted"))
