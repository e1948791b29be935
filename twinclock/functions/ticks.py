"""Expressions over the columns of a single tick."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinclock.columns import BINANCE, EXTRACTION, KUCOIN, RECEPTION, RESUMED


def raw_lag() -> Column:
    """Extraction minus reception time; negative where the two clocks disagree."""
    return F.col(EXTRACTION) - F.col(RECEPTION)


def clamped_lag(
    reception_column: str = RECEPTION, extraction_column: str = EXTRACTION
) -> Column:
    """Return the lag floored at zero, or null for a tick that was never extracted."""
    lag = F.col(extraction_column) - F.col(reception_column)
    return F.when(lag < 0, 0).otherwise(lag)


def is_resume() -> Column:
    return F.col(RESUMED) == 1


def without_hyphens(column: str = "symbol") -> Column:
    return F.replace(F.col(column), F.lit("-"), F.lit(""))


def instrument() -> Column:
    """Normalize the symbol to Binance format by removing hyphens from KuCoin symbols only."""
    return F.when(F.col("exchange") == KUCOIN, without_hyphens()).otherwise(
        F.col("symbol")
    )


def is_matchable(metric: str) -> Column:
    """Check whether a tick has the given metric and comes from Binance or KuCoin."""
    return (F.col("name") == metric) & F.col("exchange").isin(BINANCE, KUCOIN)
