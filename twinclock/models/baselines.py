"""Baseline lag per stream, using sigma clipping to remove the stalls that dominate the raw mean."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.functions.time import int_div
from twinclock.plans.summaries import STREAM_REGIME_KEYS
from twinclock.sources.schemas import WIDE_INTEGER
from twinclock.sources.scratch import stage_lookup, stage

_GROUP_KEYS = list(STREAM_REGIME_KEYS)


def _moment_aggregates() -> list[Column]:
    lag = F.col("lag_micro").cast(WIDE_INTEGER)
    weight = F.col("weight")
    return [
        F.sum(weight).alias("kept_count"),
        F.sum(lag * weight).alias("sum"),
        F.sum(lag * lag * weight).alias("squares"),
        F.max("lag_micro").alias("max_micro"),
    ]


def _stddev_and_outlier_limit(num_stddevs: int) -> tuple[Column, Column]:
    """Compute a group's standard deviation and largest non-outlier lag from its moments.

    The limit is estimated to within one in floating point, then made exact with integer arithmetic.
    Lags are centred on the integer part of the mean, which keeps every term within 38 digits.
    """
    count = F.col("kept_count").cast(WIDE_INTEGER)
    lag_sum = F.col("sum")
    int_mean = int_div(lag_sum, count)
    remainder = lag_sum - count * int_mean
    sum_squares = F.col("squares") - (lag_sum + remainder) * int_mean
    n = count.cast("double")
    stddev = F.sqrt(
        sum_squares.cast("double") / n - (remainder.cast("double") / n) ** 2
    )

    def is_inlier(offset: Column) -> Column:
        """Test ``offset - remainder / count <= num_stddevs * stddev``, squared and rearranged."""
        slack = num_stddevs**2 * sum_squares + (2 * remainder - count * offset) * offset
        min_slack = int_div(
            (num_stddevs**2 + 1) * remainder * remainder + count - 1, count
        )
        return ((count * offset <= remainder) | (slack >= min_slack)).cast("long")

    estimate = F.floor(remainder.cast("double") / n + num_stddevs * stddev)
    return stddev, int_mean + estimate - 1 + is_inlier(estimate) + is_inlier(
        estimate + 1
    )


def compute_clipped_baselines(
    timing: DataFrame, num_stddevs: int = 3, max_passes: int = 10
) -> DataFrame:
    """Compute lag baselines by iteratively dropping lags above ``mean + num_stddevs * stddev``.

    All passes reuse one materialized histogram and process only the groups that still have outliers.
    The retained lags are always those up to a limit, so that limit is the only state a group needs.
    """
    histogram = stage(
        timing.groupBy("lag_micro", *_GROUP_KEYS).agg(F.count("*").alias("weight"))
    )
    moments = _moment_aggregates()
    stddev, limit = _stddev_and_outlier_limit(num_stddevs)
    columns = [
        *_GROUP_KEYS,
        "message_count",
        "round_count",
        "kept_count",
        (F.col("sum").cast("double") / F.col("kept_count")).alias("mean_micro"),
        stddev.alias("std_micro"),
        "max_micro",
        limit.alias("limit"),
    ]
    converged = F.col("max_micro") <= F.col("limit")
    initial = {"message_count": F.col("kept_count"), "round_count": F.lit(0)}
    state = stage_lookup(
        histogram.groupBy(*_GROUP_KEYS)
        .agg(*moments)
        .withColumns(initial)
        .select(*columns)
    )
    for _ in range(max_passes):
        unconverged = state.where(~converged).select(
            *_GROUP_KEYS,
            "limit",
            "message_count",
            (F.col("round_count") + 1).alias("round_count")
        )
        if unconverged.isEmpty():
            break
        clipped = (
            histogram.join(unconverged, _GROUP_KEYS)
            .where(F.col("lag_micro") <= F.col("limit"))
            .groupBy(*_GROUP_KEYS, "message_count", "round_count")
            .agg(*moments)
        )
        state = stage_lookup(
            clipped.select(*columns).unionByName(state.where(converged))
        )
    return state.withColumn("converged", converged).drop("limit")
