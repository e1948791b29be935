"""Estimate the extraction speed needed to absorb each feed's bursts.

The model has one worker per exchange processing book updates in reception order. With reception
times r and service time s, update i starts at the maximum of r_j + (i - j) * s over all j <= i
(Lindley, "The Theory of Queues with a Single Server", 1952). Its wait is therefore the running
maximum of r_j - j * s, minus r_i - i * s. This avoids a sequential simulation: the feed is scanned
in buckets like any other ordered group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinclock.columns import RECEPTION
from twinclock.functions.time import floor_to
from twinclock.operators.ordered import (
    build_ordered_groups,
    row_position,
    running_aggregate,
)
from twinclock.operators.quantiles import exact_quantile, build_histogram
from twinclock.settings import MINUTE, SECOND
from twinclock.sources.schemas import WIDE_INTEGER
from twinclock.sources.scratch import stage

SERVICE_TIMES_MICRO = (10, 100, 1000)


def compute_queue_waits(
    ticks: DataFrame, service_times: Sequence[int] = SERVICE_TIMES_MICRO
) -> DataFrame:
    """Compute each book update's ``wait`` for each ``service_micro``. The queue is never reset.

    Ticks are deduplicated so that each update counts once across metrics and repeated rows.
    """
    order_by = [RECEPTION, "sequence", "symbol"]
    updates = stage(ticks.select("exchange", *order_by).distinct())
    offsets = {
        f"_{duration}": F.col(RECEPTION) - F.col("_place") * duration
        for duration in service_times
    }
    queued = (
        build_ordered_groups(updates, ["exchange"], order_by, bucket=10 * SECOND)
        .scan(_place=row_position())
        .scan(
            **{
                name: running_aggregate(F.max, offset)
                for name, offset in offsets.items()
            }
        )
    )
    wait_structs = [
        F.struct(
            F.lit(duration).cast("long").alias("service_micro"),
            (F.col(name) - offset).alias("wait"),
        )
        for duration, (name, offset) in zip(service_times, offsets.items(), strict=True)
    ]
    return queued.rows.select("exchange", *order_by, F.inline(F.array(*wait_structs)))


def summarize_waits_by_minute(
    ticks: DataFrame, service_times: Sequence[int] = SERVICE_TIMES_MICRO
) -> DataFrame:
    """Compute exact wait statistics per exchange, service time and reception minute."""
    keys = ["exchange", "service_micro", "minute_bucket"]
    wait, weight = F.col("wait"), F.col("weight")
    minute = F.timestamp_micros(floor_to(F.col(RECEPTION), MINUTE))
    waits = compute_queue_waits(ticks, service_times).withColumn(
        "minute_bucket", minute
    )
    total_wait = F.sum(wait.cast(WIDE_INTEGER) * weight).cast("double")
    return (
        build_histogram(waits, keys, "wait", costly=True)
        .groupBy(*keys)
        .agg(
            F.sum(weight).alias("update_count"),
            F.sum(F.when(wait > 0, weight).otherwise(0)).alias("waited_count"),
            (total_wait / F.sum(weight)).alias("mean_wait_micro"),
            exact_quantile("wait", 0.99).alias("p99_wait_micro"),
            F.max(wait).alias("max_wait_micro"),
        )
    )
