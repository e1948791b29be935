"""Backfill the match tables by time range, either to repair a period or to run in resumable steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinclock.functions.time import during
from twinclock.operators.joins import union_all
from twinclock.plans import catalog
from twinclock.plans.analysis import Analysis
from twinclock.plans.matching import match_ticks, required_tick_period
from twinclock.session import run_concurrently
from twinclock.settings import Period, Settings
from twinclock.sources.schemas import BIGINT, STRING, TIMESTAMP, build_schema
from twinclock.sources.scratch import staging_scope
from twinclock.sources.tables import TableLayout

MATCH_PROGRESS = TableLayout(
    "match_progress",
    build_schema(
        {
            "clock": STRING,
            "chunk_start": TIMESTAMP,
            "read_from": TIMESTAMP,
            "row_count": BIGINT,
            "matched_count": BIGINT,
        }
    ),
    cluster_by=("clock",),
    time="chunk_start",
)


def match_period(
    ticks: DataFrame, period: Period, clock: str, settings: Settings
) -> DataFrame:
    """Compute matches for a period, reading only the ticks in its chunks and the warm-up chunk."""
    required_ticks = ticks.where(during(required_tick_period(period, settings)))
    return match_ticks(required_ticks, clock, settings).where(during(period))


def _count_rows_per_chunk(
    matches: DataFrame, clock: str, period: Period, settings: Settings
) -> DataFrame:
    all_chunks = matches.sparkSession.range(
        period.start, period.end, settings.chunk, 1
    ).toDF("chunk")
    warm_up_start = F.greatest(
        F.col("chunk") - settings.chunk, F.lit(settings.matching.start)
    )
    return (
        matches.unionByName(all_chunks, allowMissingColumns=True)
        .groupBy("chunk")
        .agg(
            F.lit(clock).alias("clock"),
            F.timestamp_micros("chunk").alias("chunk_start"),
            F.timestamp_micros(warm_up_start).alias("read_from"),
            F.count("binanceSequence").alias("row_count"),
            F.count("kucoinSequence").alias("matched_count"),
        )
    )


def backfill_next_chunks(analysis: Analysis, num_chunks: int) -> bool:
    """Backfill the next ``num_chunks`` chunks for both clocks. Return False if none were pending.

    Each step resumes solely from the stored checkpoint, so it behaves the same after a failure as
    after a success. The checkpoint is written last, and any partial output from a failed step is
    overwritten on retry.
    """
    if num_chunks < 1:
        raise ValueError("a step must cover at least one chunk")
    settings = analysis.settings
    full_period = analysis.settings.matching
    progress = analysis.open(MATCH_PROGRESS)
    fingerprint = [analysis.recipe(catalog.MATCH_RECEPTION), analysis.batches]
    start = (
        progress.mark("finished_until")
        if progress.mark("recipe") == fingerprint
        else full_period.start
    )
    if start == full_period.end:
        return False
    period = Period(start, min(start + num_chunks * settings.chunk, full_period.end))
    ticks = analysis.ticks(of=[required_tick_period(period, settings)])

    def backfill_clock(clock: str) -> DataFrame:
        table_spec = catalog.MATCHES[clock]
        table = analysis.open(table_spec.layout)
        metadata = analysis.build_marks(
            table_spec, changed=None if period.end == full_period.end else period
        )
        table.replace_period(
            period, match_period(ticks, period, clock, settings), metadata
        )
        return _count_rows_per_chunk(table.read(period), clock, period, settings)

    with staging_scope(analysis.spark):
        counts = run_concurrently(analysis.spark, backfill_clock, catalog.MATCHES)
    progress.replace_period(
        period, union_all(counts), {"recipe": fingerprint, "finished_until": period.end}
    )
    return True
