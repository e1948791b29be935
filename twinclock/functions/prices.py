"""Price comparisons that return null instead of raising on zero, negative or non-finite input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    # Spark orders NaN above infinity, so this one comparison excludes both.
    return F.abs(value) < math.inf


def is_valid_price(value: Column) -> Column:
    """Check whether a value is finite and positive."""
    return (value > 0) & (value < math.inf)


def gap_bps(price: Column, other_price: Column) -> Column:
    """Return ``10000 * log10(price / other_price)`` if the ratio is finite and positive, else null.

    The logarithm has base 10, so one unit is about 2.3 conventional basis points.
    """
    ratio = F.try_divide(price, other_price)
    return F.when(is_valid_price(ratio), 10_000 * F.log10(ratio))


def mismatch(price: Column, other_price: Column) -> Column:
    """Return 1 if the prices differ, 0 if equal (NaN equals NaN), or null if either is null."""
    return (price != other_price).cast("int")


def sign_flip(gap: Column, other_gap: Column) -> Column:
    """Return 0 if both gaps have the same sign, else 1. A zero or null gap counts as a flip."""
    return F.when(F.signum(gap) * F.signum(other_gap) > 0, 0).otherwise(1)


def direction(gap: Column, threshold: Column | float) -> Column:
    """Return 1 if the gap is above ``threshold``, -1 if below ``-threshold``, and 0 otherwise."""
    return F.when(gap > threshold, 1).when(gap < -threshold, -1).otherwise(0)
