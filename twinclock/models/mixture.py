"""Two-component Gaussian mixture model of each feed's log lag, with a fast and a slow component."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.sources.scratch import stage_lookup, stage

MIN_MESSAGES = 100
MIN_STDDEV = 0.1

_GROUP_KEYS = ["exchange", "regime"]
_COMPONENTS = ("fast", "slow")


def _component_struct(weight: Column, mean: Column, stddev: Column) -> Column:
    return F.struct(
        weight.alias("weight"), mean.alias("mean_log_lag"), stddev.alias("std_log_lag")
    )


def _weighted_mean_and_stddev(weight: Column, center: Column) -> tuple[Column, Column]:
    """Return weighted mean and stddev aggregates of ``y``, centering the sums for numerical stability."""
    offset = F.col("y") - center
    mean_offset = F.coalesce(
        F.try_divide(F.sum(weight * offset), F.sum(weight)), F.lit(0.0)
    )
    variance = (
        F.try_divide(F.sum(weight * offset * offset), F.sum(weight))
        - mean_offset * mean_offset
    )
    return F.first(center) + mean_offset, F.sqrt(F.greatest(variance, F.lit(0.0)))


def _log_density(component: Column) -> Column:
    z_score = (F.col("y") - component["mean_log_lag"]) / component["std_log_lag"]
    coefficient = (
        F.greatest(component["weight"], F.lit(sys.float_info.min))
        / component["std_log_lag"]
    )
    return F.log(coefficient) - z_score * z_score / 2


def _initialize_components(histogram: DataFrame) -> DataFrame:
    eligible_groups = (
        histogram.groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("n").alias("message_count"),
            F.count("*").alias("lags"),
            F.min("y").alias("low"),
        )
        .where((F.col("message_count") >= MIN_MESSAGES) & (F.col("lags") > 1))
    )
    mean, stddev = _weighted_mean_and_stddev(F.col("n"), F.col("low"))
    return (
        histogram.join(stage_lookup(eligible_groups), _GROUP_KEYS)
        .groupBy(*_GROUP_KEYS, "message_count")
        .agg(
            _component_struct(F.lit(0.5), mean - stddev, stddev).alias("fast"),
            _component_struct(F.lit(0.5), mean + stddev, stddev).alias("slow"),
        )
    )


def _update_component(name: str) -> Column:
    soft_count = F.col(f"{name}_mass")
    mean, stddev = _weighted_mean_and_stddev(soft_count, F.col(name)["mean_log_lag"])
    weight = F.sum(soft_count) / F.sum("n")
    return _component_struct(weight, mean, F.greatest(stddev, F.lit(MIN_STDDEV))).alias(
        name
    )


def fit_mixture(timing: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit both components for each exchange and regime by expectation-maximization.

    Equal lags have equal responsibilities, so each iteration is a single aggregation over a staged
    lag histogram, covering all groups at once.
    """
    histogram = stage(
        timing.where(F.col("lag_micro") > 0)
        .groupBy("lag_micro", *_GROUP_KEYS)
        .agg(F.count("*").alias("n"))
        .select(*_GROUP_KEYS, F.log("lag_micro").alias("y"), "n")
    )
    slow_log_odds = _log_density(F.col("slow")) - _log_density(F.col("fast"))
    soft_counts = {
        "fast_mass": F.col("n") / (1 + F.exp(slow_log_odds)),
        "slow_mass": F.col("n") / (1 + F.exp(-slow_log_odds)),
    }
    update_exprs = [_update_component(name) for name in _COMPONENTS]
    components = stage_lookup(_initialize_components(histogram))
    for _ in range(iterations):
        assignments = histogram.join(components, _GROUP_KEYS).withColumns(soft_counts)
        components = stage_lookup(
            assignments.groupBy(*_GROUP_KEYS, "message_count").agg(*update_exprs)
        )
    return components.select(
        "*", F.posexplode(F.array(*_COMPONENTS)).alias("index", "mode")
    ).select(
        *_GROUP_KEYS, (F.col("index") + 1).alias("component"), "message_count", "mode.*"
    )
