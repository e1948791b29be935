"""Zone maps that identify which periods of a stored table may contain given join key values.

Tables are partitioned by event time but joined on reception time and sequence number. These usually
correlate with event time, but a tick can arrive hours late and a counter can reset. A single
min/max range per hour would then be too wide for pruning. Values are therefore bucketed into cells,
and a *zone* holds the min/max key value and event time for one instrument, cell and hour.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.columns import TIME
from twinclock.functions.shapes import explode_variants
from twinclock.functions.time import floor_to
from twinclock.settings import HOUR, Period, bounding_period, merge_periods
from twinclock.sources.partials import PartialAggregate, get_hour_fingerprints
from twinclock.sources.tables import Table

# Values in a cell differ only in this many low bits: about a minute for microsecond timestamps.
CLOCK_BITS = 26
COUNTER_BITS = 16
# A slow-moving counter stays in one cell for many hours, so lookup values use finer buckets.
_REFINEMENT_BITS = 8

_CELL_KEYS = ["instrument", "cell"]


@dataclass(frozen=True)
class ZoneMap:
    """A min/max index on the lookup keys of a table.

    Attributes:
        instrument: returns the instrument expression. Keys are compared within an instrument.
        keys: maps each integer key column to its cell width in bits.
    """

    instrument: Callable[[], Column]
    keys: Mapping[str, int]

    def update(self, table: Table, period: Period) -> None:
        """Index the hours of ``period`` eagerly, so that the next lookup need not scan them."""
        if len(table.hours()) > 1:
            self._zones.update(table, [period])

    def periods(
        self, table: Table, key: str, lookup_df: DataFrame, search_period: Period
    ) -> list[Period]:
        """Return the parts of ``search_period`` that may contain any of the keys in ``lookup_df``.

        ``lookup_df`` has two columns, the value and the instrument. It is aggregated into narrow
        ranges before being joined to the zones, so the lookup is a small equi-join regardless of
        the number of keys.
        """
        if len(get_hour_fingerprints(table, [search_period])) <= 1:
            return [search_period]
        ranges_df = (
            lookup_df.toDF("value", "instrument")
            .groupBy(
                "instrument", F.shiftright("value", self.keys[key] - _REFINEMENT_BITS)
            )
            .agg(F.min("value").alias("least"), F.max("value").alias("greatest"))
            .withColumn("cell", F.shiftright("least", self.keys[key]))
        )
        zones_df = self._zones.read(table, [search_period]).where(F.col("key") == key)
        matched_df = zones_df.join(ranges_df, _CELL_KEYS).where(
            "least <= high AND low <= greatest"
        )
        hourly_bounds_df = matched_df.groupBy(floor_to(F.col("first"), HOUR)).agg(
            F.min("first"), F.max("last")
        )
        matched_periods = [
            Period(first, last + 1) for _, first, last in hourly_bounds_df.collect()
        ]
        padded_periods = merge_periods(
            period.widened(HOUR) for period in matched_periods
        )
        merged_periods = [
            bounding_period(filter(padded.covers, matched_periods))
            for padded in padded_periods
        ]
        return [
            clipped
            for period in merged_periods
            if (clipped := period.within(search_period))
        ]

    @cached_property
    def _zones(self) -> PartialAggregate:
        return PartialAggregate("zones", self._derive)

    def _derive(self, df: DataFrame) -> DataFrame:
        key_variants = {
            key: {"value": F.col(key), "cell": F.shiftright(key, bits)}
            for key, bits in self.keys.items()
        }
        common_cols = [
            self.instrument().alias("instrument"),
            F.unix_micros(TIME).alias("at"),
        ]
        return (
            df.select("hour", *common_cols, explode_variants("key", key_variants))
            .where(F.col("value").isNotNull())
            .groupBy("hour", "key", *_CELL_KEYS)
            .agg(
                F.min("value").alias("low"),
                F.max("value").alias("high"),
                F.min("at").alias("first"),
                F.max("at").alias("last"),
            )
        )
