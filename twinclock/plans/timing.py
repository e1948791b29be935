"""Per-message timing: extraction lag and distortion of the gap to the previous message."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinclock.columns import EXTRACTION, RECEPTION, RESUMED, STREAM_KEY, TIME
from twinclock.functions.ticks import clamped_lag, is_resume
from twinclock.functions.time import during, floor_time, regime
from twinclock.operators.ordered import (
    NO_HOT_KEYS,
    HotKeys,
    OrderedGroups,
    find_hot_keys,
    get_max_group_rows,
    build_ordered_groups,
    previous_value,
)
from twinclock.settings import DEFAULT_SETTINGS, MINUTE, Settings
from twinclock.sources.sinks import hour_partition_value

STREAM_MINUTE_KEYS = ("minute_bucket", *STREAM_KEY)
STREAM_HOUR_KEYS = ("hour", *STREAM_KEY)
# Ticks that tie on all sort keys have identical timing, so results don't depend on stored row order.
ARRIVAL_ORDER = (RECEPTION, EXTRACTION, "sequence", TIME, RESUMED)
# Copies of each row that a task buffers when computing and writing runs for whole stream-hours.
_HOUR_BUFFERS = 4

VALID = "valid"
BUCKET_START = "bucket_start"
SEQUENCE_GAP = "sequence_gap"
FIRST_AFTER_RESUME = "first_after_resume"
STATUSES = (VALID, BUCKET_START, SEQUENCE_GAP, FIRST_AFTER_RESUME)


def prepare_timing_ticks(
    ticks: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter to the session's extracted ticks and add ``regime``, ``minute_bucket`` and ``lag_micro``."""
    return (
        ticks.where(during(settings.session) & F.col(EXTRACTION).isNotNull())
        .drop("value")
        .withColumns(
            {
                "regime": regime(settings.regime_cut),
                "minute_bucket": floor_time(MINUTE),
                "lag_micro": clamped_lag(),
            }
        )
    )


def crowded_minutes(ticks: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> HotKeys:
    """Find hot stream-minute keys that would overload a task in timing or its downstream tables."""
    return find_hot_keys(prepare_timing_ticks(ticks, settings), STREAM_MINUTE_KEYS)


def crowded_hours(ticks: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> HotKeys:
    """Find hot stream-hour keys with too many rows for a single task."""
    hourly_ticks = prepare_timing_ticks(ticks, settings).withColumn(
        "hour", hour_partition_value()
    )
    max_rows = -(-get_max_group_rows(ticks.sparkSession) // _HOUR_BUFFERS)
    return find_hot_keys(hourly_ticks, STREAM_HOUR_KEYS, limit=max_rows)


def range_partition_stream_minutes(
    df: DataFrame, *partition_keys: str
) -> OrderedGroups:
    """Range-partition stream-minute groups by a subset of their keys. Assumes no hot keys."""
    partitioned = df.withColumn("hour", hour_partition_value()).repartitionByRange(
        *partition_keys
    )
    return build_ordered_groups(
        partitioned, [*STREAM_MINUTE_KEYS, "hour"], ARRIVAL_ORDER, crowd=NO_HOT_KEYS
    )


def compare_with_predecessor(groups: OrderedGroups) -> OrderedGroups:
    """Add ``d_status`` and, on valid rows, ``reception_gap`` and its distortion ``d_micro``.

    Gaps are only meaningful between consecutive messages, so a row is valid unless it follows
    a reconnect, is first in its group or breaks the sequence. The distortion is the extraction gap
    minus the reception gap: positive for stretching, negative for compression.
    """
    status = (
        F.when(is_resume(), FIRST_AFTER_RESUME)
        .when(F.col("_sequence").isNull(), BUCKET_START)
        .when(F.try_subtract("sequence", "_sequence") == 1, VALID)
        .otherwise(SEQUENCE_GAP)
    )
    is_valid = F.col("d_status") == VALID
    return (
        groups.scan(
            _sequence=previous_value(F.col("sequence")),
            _reception=previous_value(F.col(RECEPTION)),
            _extraction=previous_value(F.col(EXTRACTION)),
        )
        .with_columns(d_status=status)
        .with_columns(
            reception_gap=F.when(is_valid, F.col(RECEPTION) - F.col("_reception"))
        )
        .with_columns(
            d_micro=F.col(EXTRACTION) - F.col("_extraction") - F.col("reception_gap")
        )
        .drop("_sequence", "_reception", "_extraction")
    )


def compute_message_timing(
    ticks: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    apart_by: Sequence[str] = (),
    crowd: HotKeys | None = None,
) -> DataFrame:
    """Compute each tick's timing relative to the previous tick in the same stream and minute.

    If ``ticks`` contains several feeds, ``apart_by`` lists the extra grouping keys that identify them.
    """
    keys = [*STREAM_MINUTE_KEYS, *apart_by]
    return compare_with_predecessor(
        build_ordered_groups(
            prepare_timing_ticks(ticks, settings), keys, ARRIVAL_ORDER, crowd=crowd
        )
    ).rows


def compute_range_partitioned_timing(
    ticks: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute message timing using range partitioning. Assumes no hot stream-minute keys.

    Range partitioning on whole minutes satisfies the window just as hash partitioning would, and
    matches the table's storage order, so the window and the write share one shuffle.
    """
    groups = range_partition_stream_minutes(
        prepare_timing_ticks(ticks, settings), *STREAM_HOUR_KEYS, "minute_bucket"
    )
    return compare_with_predecessor(groups).rows
