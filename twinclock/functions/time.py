"""Time arithmetic on epoch microseconds, independent of the session time zone."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinclock.columns import CALM, HIGH, TIME
from twinclock.settings import Period


def timestamp_at(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def floor_to(value: Column, step: int, origin: int = 0) -> Column:
    """Round ``value`` down to the nearest ``origin + k * step`` for integer ``k``."""
    return value - F.pmod(value - origin, F.lit(step))


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Stays exact beyond a double's 53-bit precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_time(step: int, column: str = TIME) -> Column:
    """Round a timestamp column down to a multiple of ``step`` microseconds in UTC."""
    return F.timestamp_micros(floor_to(F.unix_micros(column), step))


def during(period: Period, column: str = TIME) -> Column:
    """Check whether a timestamp is within the period. Supports Parquet predicate pushdown."""
    timestamp = F.col(column)
    return (timestamp >= timestamp_at(period.start)) & (
        timestamp < timestamp_at(period.end)
    )


def during_any(periods: Iterable[Period]) -> Column:
    return reduce(or_, map(during, periods), F.lit(False))


def regime(cutoff: int) -> Column:
    """Return ``calm`` for events before the cutoff and ``high`` otherwise."""
    return F.when(F.col(TIME) < timestamp_at(cutoff), CALM).otherwise(HIGH)
