"""Nearest-rank quantiles: the p-quantile of n values is the one at ascending rank ``ceil(p * n)``.

Spark's exact percentile holds all distinct values of a group in one buffer and multiplies ranks
in floating point. The exact quantiles here come from a cumulative histogram instead, which is
aggregated before the shuffle and summed in slices of bounded size.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinclock.functions.shapes import explode_variants
from twinclock.operators.ordered import (
    NO_HOT_KEYS,
    build_ordered_groups,
    running_aggregate,
    total,
)
from twinclock.sources.scratch import stage

# Width of a histogram slice in integer values, which also bounds its row count.
VALUES_PER_SLICE = 1 << 18
# Maximum rank error of approximate quantiles, as a fraction of a group's row count.
RANK_ERROR = 0.001
# Weights within this relative tolerance share a sketch, which is queried at this many quantiles.
_WEIGHT_TOLERANCE = 0.01
_SKETCH_POINTS = 100


def build_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *extra_aggs: Column,
    count: Column | None = None,
    bucket: int | None = VALUES_PER_SLICE,
    costly: bool = False,
) -> DataFrame:
    """Return one row per group and distinct non-null integer value, with any extra aggregates.

    ``weight`` is the value's row count, ``rank`` the cumulative count up to and including it, and
    ``size`` the group total. ``count`` overrides the counting aggregate, for rows that represent
    multiple records. Pass ``bucket=None`` for low-cardinality values. The counts are read twice,
    so set ``costly`` to stage them if the input is expensive to compute.
    """
    count = F.count("*") if count is None else count
    counts_df = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(value_col, *keys)
        .agg(count.alias("weight"), *extra_aggs)
    )
    counts_df = stage(counts_df) if costly else counts_df
    weight = F.col("weight")
    groups = build_ordered_groups(
        counts_df, keys, [value_col], bucket=bucket, crowd=NO_HOT_KEYS
    )
    return groups.scan(rank=running_aggregate(F.sum, weight), size=total(weight)).rows


def exact_quantile(
    value_col: str, p: float, rank_col: str = "rank", size_col: str = "size"
) -> Column:
    """Return an aggregate that selects the p-quantile of ranked rows; null for a group of size 0."""
    fraction = Fraction(str(p))
    meets_target_rank = (
        F.col(rank_col) * fraction.denominator >= F.col(size_col) * fraction.numerator
    )
    return F.min(F.when(meets_target_rank & (F.col(rank_col) > 0), F.col(value_col)))


def approximate_quantiles(value: Column, probabilities: Sequence[float]) -> Column:
    """Return an aggregate that estimates quantiles as an array of doubles from one bounded sketch."""
    return F.percentile_approx(
        value.cast("double"), list(probabilities), int(1 / RANK_ERROR)
    )


def build_weighted_points(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column], weight: Column
) -> DataFrame:
    """Summarize each group and ``measure`` as ranked points for approximate weighted quantiles.

    Spark's sketches do not support weights, so rows of nearly equal weight share a sketch. Each
    sketch is queried at evenly spaced ranks and its weight is divided among those points. Applying
    ``exact_quantile`` to their ``value`` then has a rank error below 1% of the group's weight.

    ``size`` (the total weight of non-null values) and ``largest`` are exact. A measure with no
    values yields one point in which all of these are null.
    """
    probabilities = [(i + 0.5) / _SKETCH_POINTS for i in range(_SKETCH_POINTS)]
    sketches = {
        name: F.struct(
            approximate_quantiles(value, probabilities).alias("readings"),
            F.least(F.greatest(F.count(value), F.lit(1)), F.lit(_SKETCH_POINTS)).alias(
                "points"
            ),
            F.sum(F.when(value.isNotNull(), weight)).alias("weight"),
            F.max(value).alias("largest"),
        )
        for name, value in measures.items()
    }
    variants = {name: {"sketch": F.col(name)} for name in measures}
    sketch, point = F.col("sketch"), F.col("point")
    point_value = sketch["readings"][
        F.floor((point - 0.5) * _SKETCH_POINTS / sketch["points"])
    ]
    cumulative_window = Window.partitionBy(*keys, "measure").orderBy("value")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy(*keys, F.round(F.log(weight) / _WEIGHT_TOLERANCE))
        .agg(*[sketch_agg.alias(name) for name, sketch_agg in sketches.items()])
        .select(*keys, explode_variants("measure", variants))
        .withColumn("point", F.explode(F.sequence(F.lit(1), sketch["points"])))
        .withColumn("value", point_value)
        .select(
            *keys,
            "measure",
            "value",
            F.sum(sketch["weight"] / sketch["points"])
            .over(cumulative_window)
            .alias("rank"),
            F.sum(F.when(point == 1, sketch["weight"])).over(full_window).alias("size"),
            F.max(sketch["largest"]).over(full_window).alias("largest"),
        )
    )
