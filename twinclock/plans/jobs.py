"""Core analysis jobs.

Each table job computes a table, writes it partitioned by hour and returns it read back from storage.
Upstream tables are taken from ``given``, read from ``out_dir`` if they were written with the same
settings and input files, or otherwise computed on demand. Existing rows from other periods are
preserved and included in the three summary tables.
"""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from twinclock.plans import catalog, rollups
from twinclock.plans.analysis import Analysis, AnalysisOptions
from twinclock.plans.episodes import find_unbroken_episodes
from twinclock.plans.matching import pair_messages_reversed
from twinclock.plans.messages import deduplicate_messages
from twinclock.plans.summaries import measure_cadence


def binance_timing(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Write the lag, continuity status and gap distortion of each Binance tick.

    This table provides the Binance side of every cross-exchange timing comparison.
    """
    return Analysis(spark, data_dir, **options).store(catalog.BINANCE_TIMING)


def kucoin_timing(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Write the lag, continuity status and gap distortion of each KuCoin tick.

    Episodes, stream metrics and the relative timing of pairs are all derived from this table.
    """
    return Analysis(spark, data_dir, **options).store(catalog.KUCOIN_TIMING)


def episode_messages(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Write the distorted KuCoin ticks, each labeled with the run it belongs to.

    This table links a matched pair to the episode of its KuCoin tick.
    """
    return Analysis(spark, data_dir, **options).store(catalog.EPISODE_MESSAGES)


def episodes(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Write the KuCoin runs of stretched or compressed gaps.

    A long run indicates a queue building up or draining, while a short one is just jitter.
    """
    return Analysis(spark, data_dir, **options).store(catalog.EPISODES)


def binance_episodes(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Write the Binance runs of stretched or compressed gaps."""
    return Analysis(spark, data_dir, **options).store(catalog.BINANCE_EPISODES)


def persistent_run_quantiles(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Write the spread of persistent run lengths across KuCoin streams.

    A narrow spread means that persistence is pipeline-wide rather than specific to a few streams.
    """
    return Analysis(spark, data_dir, **options).store(catalog.PERSISTENT_RUN_QUANTILES)


def stream_metrics(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Write each KuCoin stream's message rate, lag and episode metrics."""
    return Analysis(spark, data_dir, **options).store(catalog.STREAM_METRICS)


def window_stream_metrics(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Compute ``stream_metrics`` for one time window of stored data, such as a day or an incident.

    The window defaults to the session and may span data written by any number of job runs.
    Full hours are merged from partial aggregates, so rows are read only at the window boundaries.
    An episode is attributed entirely to the window in which it starts.
    """
    analysis = Analysis(spark, data_dir, **options)
    summary = catalog.STREAM_METRICS
    catalog.store_missing(analysis, summary.inputs)
    window = analysis.window or analysis.settings.session
    inputs = [analysis.open(table.layout) for table in summary.inputs]
    with analysis.tasks_for(summary):
        return summary.published(
            rollups.compute_window_stream_metrics(analysis.settings, window, *inputs)
        )


def stream_cadence(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Write each KuCoin stream's median gaps, using the schema of the supplied cadence table."""
    analysis = Analysis(spark, data_dir, **options)
    table = analysis.open(catalog.STREAM_CADENCE)
    table.replace_all(measure_cadence(analysis.rows(catalog.KUCOIN_TIMING)))
    return table.read()


def match_reception(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Write each Binance price with the latest KuCoin price as of its reception time.

    These are the pairs a consumer would see with zero extraction latency.
    """
    return Analysis(spark, data_dir, **options).store(catalog.MATCH_RECEPTION)


def match_extraction(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Write each Binance price with the latest KuCoin price as of its extraction time.

    These are the pairs a consumer of the extracted metrics actually sees.
    """
    return Analysis(spark, data_dir, **options).store(catalog.MATCH_EXTRACTION)


def clock_comparison(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Write the reception and extraction matches of each Binance price in one row.

    Where the two matches differ, processing delay changed which prices a consumer compared.
    """
    return Analysis(spark, data_dir, **options).store(catalog.CLOCK_COMPARISON)


def relative_timing(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Write the lag and distortion differences between the two sides of each pair.

    Delay common to both feeds does not affect matching; only the difference between them can.
    """
    return Analysis(spark, data_dir, **options).store(catalog.RELATIVE_TIMING)


def relative_deciles(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Write hourly deciles of the pairs' lag and distortion differences."""
    return Analysis(spark, data_dir, **options).store(catalog.RELATIVE_DECILES)


def dislocation_mismatch(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Write the fresh pairs with their price gap under each clock and their mismatch metrics.

    Stale matches are excluded because their gap reflects a quiet market more than delay.
    """
    return Analysis(spark, data_dir, **options).store(catalog.DISLOCATION_MISMATCH)


def mismatch_episodes(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Write the pairs with their flags and the episode containing their KuCoin match.

    This table links timing within a stream to cross-exchange errors.
    """
    return Analysis(spark, data_dir, **options).store(catalog.MISMATCH_EPISODES)


def full_analysis_run(
    spark: SparkSession,
    data_dir: str,
    rebuild: bool = False,
    **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Write all thirteen analysis tables and report the size and time span of each.

    Independent tables are built concurrently, and the first stage failure aborts the run.
    A rerun skips tables already completed with the same settings and input files, unless
    ``rebuild`` is set. Existing rows from other periods are preserved.
    """
    analysis = Analysis(spark, data_dir, **options)
    pending_tables = [
        table
        for table in catalog.FULL_ANALYSIS
        if rebuild or not analysis.is_stored(table)
    ]
    catalog.store_all(analysis, pending_tables)
    return catalog.compute_table_extents(analysis)


def dislocation_measured_cadence(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Write the fresh pairs, using cadence measured from the feed instead of a supplied table."""
    return Analysis(spark, data_dir, **options).store(
        catalog.DISLOCATION_MEASURED_CADENCE
    )


def unbroken_episodes(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Find KuCoin runs without splitting them at minute boundaries."""
    analysis = Analysis(spark, data_dir, **options)
    ticks = analysis.ticks("kucoin_ticks", of=catalog.SESSION)
    return find_unbroken_episodes(ticks, analysis.settings)


def dedupe_ticks(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Deduplicate both feeds to one tick per message and count each message's copies.

    Redeliveries and repeated extractions would otherwise cause fan-out in every join.
    """
    return deduplicate_messages(Analysis(spark, data_dir, **options).ticks())


def unique_pairs(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Pair each Binance message with exactly one KuCoin message under each clock.

    If ``out_dir`` is set, the pairs are written there for downstream reports and models.
    """
    analysis = Analysis(spark, data_dir, **options)
    get_table = analysis.store if options.get("out_dir") else analysis.rows
    return get_table(catalog.UNIQUE_PAIRS)


def reverse_pairs(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Pair each KuCoin message with exactly one Binance message under each clock.

    This shows whether the findings hold when the match direction is reversed.
    """
    analysis = Analysis(spark, data_dir, **options)
    return pair_messages_reversed(
        analysis.ticks(of=catalog.MATCHED_MESSAGES), analysis.settings
    )
