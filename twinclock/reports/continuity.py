"""Reports on missing messages, reconnects and out-of-order extraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinclock.columns import EXTRACTION, RECEPTION, STREAM_KEY
from twinclock.functions.ticks import clamped_lag, is_resume, raw_lag
from twinclock.operators.asof import asof_join
from twinclock.operators.ordered import build_ordered_groups, running_aggregate
from twinclock.operators.sliding import with_leading_aggregates
from twinclock.plans.messages import deduplicate_messages
from twinclock.plans.timing import STATUSES
from twinclock.settings import MINUTE, SECOND
from twinclock.sources.scratch import stage

_SEQUENCE_NUMBERS_PER_SLICE = 1 << 14


def summarize_statuses(timing: DataFrame) -> DataFrame:
    """Count messages by status per stream and regime, with the share valid for distortion analysis."""
    return (
        timing.groupBy(*STREAM_KEY, "regime")
        .agg(
            F.count("*").alias("message_count"),
            *[
                F.count_if(F.col("d_status") == status).alias(f"{status}_count")
                for status in STATUSES
            ],
            F.count_if(raw_lag() < 0).alias("clamped_count"),
            F.count_if(F.col("d_micro") == 0).alias("zero_distortion_count"),
        )
        .withColumn("valid_share", F.col("valid_count") / F.col("message_count"))
    )


def find_sequence_gaps(ticks: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find each stream's sequence gaps and count the missing messages that were delivered late.

    A gap may span billions of sequence numbers, so it is never enumerated. Instead, stored and
    delivered numbers are sorted together and grouped by the preceding stored number.
    """
    sequence = F.col("sequence")
    is_stored = F.col("stored")
    prev_stored = F.col("stored_below")
    sequence_numbers = (
        ticks.withColumn("stored", F.lit(True))
        .unionByName(deliveries.select(*ticks.columns, F.lit(False).alias("stored")))
        .groupBy(sequence, *STREAM_KEY)
        .agg(
            F.bool_or(is_stored).alias("stored"),
            F.bool_or(is_stored & is_resume()).alias("resumes"),
        )
    )
    return (
        build_ordered_groups(
            stage(sequence_numbers),
            STREAM_KEY,
            ["sequence"],
            bucket=_SEQUENCE_NUMBERS_PER_SLICE,
        )
        .scan(
            stored_below=running_aggregate(
                F.max, F.when(is_stored, sequence), inclusive=False
            )
        )
        .rows.where(
            prev_stored.isNotNull() & (~is_stored | (prev_stored + 1 < sequence))
        )
        .groupBy(*STREAM_KEY, (prev_stored + 1).alias("first_missing"))
        .agg(
            F.max(F.when(is_stored, sequence - 1)).alias("last_missing"),
            F.max(F.when(is_stored, sequence - 1 - prev_stored)).alias("missing_count"),
            F.bool_or("resumes").alias("ends_at_resume"),
            F.count_if(~is_stored).alias("recovered_count"),
        )
        .where(F.col("last_missing").isNotNull())
    )


def measure_resume_recovery(ticks: DataFrame, window: int = SECOND) -> DataFrame:
    """Measure the idle time before each reconnect and the lag in the window after it."""
    resumes = ticks.where(is_resume()).select(*STREAM_KEY, RECEPTION).distinct()
    # Shift by one microsecond so the as-of join only matches ticks strictly before the reconnect.
    shifted_ticks = ticks.select(
        *STREAM_KEY,
        (F.col(RECEPTION) + 1).alias(RECEPTION),
        F.col(RECEPTION).alias("at"),
    )
    idle_times = asof_join(
        resumes, shifted_ticks, STREAM_KEY, {"before": RECEPTION}, ["at"], bucket=MINUTE
    ).select(
        *STREAM_KEY,
        RECEPTION,
        (F.col(RECEPTION) - F.col("before.at")).alias("silence_micro"),
    )
    aggregates = {
        "message_count": (F.sum, F.lit(1)),
        "max_lag_micro": (F.max, clamped_lag()),
        "lag_sum": (F.sum, clamped_lag()),
        "lag_count": (F.sum, F.col(EXTRACTION).isNotNull().cast("int")),
    }
    return with_leading_aggregates(
        stage(idle_times), ticks, STREAM_KEY, RECEPTION, window, aggregates
    ).select(
        *STREAM_KEY,
        F.col(RECEPTION).alias("resume_micro"),
        "silence_micro",
        "message_count",
        "max_lag_micro",
        F.try_divide("lag_sum", "lag_count").alias("mean_lag_micro"),
    )


def find_out_of_order_messages(ticks: DataFrame) -> DataFrame:
    """Find messages that were extracted after a later-received message in the same stream.

    Streams are scanned in descending reception order. Ties are sorted by descending extraction
    time, so messages received together never count as out of order relative to each other.
    """
    message_keys = [*STREAM_KEY, "sequence", RECEPTION, EXTRACTION]
    messages = deduplicate_messages(ticks.where(F.col(EXTRACTION).isNotNull())).select(
        *message_keys
    )
    negated_times = {"back_re": -F.col(RECEPTION), "back_ext": -F.col(EXTRACTION)}
    reversed_groups = build_ordered_groups(
        stage(messages).withColumns(negated_times),
        STREAM_KEY,
        list(negated_times),
        bucket=MINUTE,
    )
    reorder_delay = F.col(EXTRACTION) - F.col("soonest")
    return (
        reversed_groups.scan(
            soonest=running_aggregate(F.min, F.col(EXTRACTION), inclusive=False)
        )
        .rows.where(reorder_delay > 0)
        .select(*message_keys, reorder_delay.alias("overtaken_by_micro"))
    )
