"""Aggregates that return null on constant input, avoiding errors and floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _has_variance(value: Column) -> Column:
    # Compare min and max: a constant's variance may not be exactly 0 when merged across tasks.
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    stddev_product = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        _has_variance(x) & _has_variance(y),
        F.try_divide(F.covar_pop(x, y), stddev_product),
    )


def slope(x: Column, y: Column) -> Column:
    """Return the least-squares regression slope of ``y`` on ``x``, or null if ``x`` is constant."""
    covariance = F.when(_has_variance(y), F.covar_pop(x, y)).otherwise(0.0)
    return F.when(_has_variance(x), F.try_divide(covariance, F.var_pop(x)))
