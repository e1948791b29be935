"""Jobs that load, validate and repair stored tables. All are safe to interrupt and rerun."""

from collections.abc import Sequence
from itertools import pairwise
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinclock.columns import BINANCE, FEEDS, KUCOIN
from twinclock.counted import weighted_count
from twinclock.functions.time import during, floor_time
from twinclock.maintenance import (
    backfill,
    compaction,
    deliveries,
    incremental,
    loading,
    naming,
    propagation,
    publishing,
    reconciliation,
    validation,
)
from twinclock.operators.joins import union_all
from twinclock.plans import catalog
from twinclock.plans.analysis import Analysis, DerivedTable, AnalysisOptions
from twinclock.plans.matching import required_tick_period
from twinclock.session import bounded_tasks, run_concurrently
from twinclock.settings import ALL_TIME, MINUTE, Period, instant
from twinclock.sources.buckets import ensure_buckets
from twinclock.sources.files import Folder
from twinclock.sources.lines import decode_lines
from twinclock.sources.schemas import TICK_SCHEMA
from twinclock.sources.scratch import create_scratch_folder, stage

# Default load ranges for the recorded session: two consecutive ranges, then one overlapping both.
RECORDED_RANGES = (
    Period.between("2026-03-03 14:00", "2026-03-03 14:20"),
    Period.between("2026-03-03 14:20", "2026-03-03 15:00"),
    Period.between("2026-03-03 14:10", "2026-03-03 14:40"),
)
RECORDED_BATCH_CUTS = (instant("2026-03-03 15:30"),)


def ingest_tick_lines(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Decode raw lines into the tick store, quarantine invalid ones and return each line's outcome.

    Idempotent: each input file is loaded only once.
    """
    analysis = Analysis(spark, data_dir, **options)
    feeds = analysis.feeds
    files = list(analysis.feeds.files("tick_lines"))
    decoded = stage(decode_lines(feeds.part("tick_lines", files)))
    for layout, filter_lines in (
        (loading.TICK_STORE, loading.accepted),
        (loading.REJECTED_LINES, loading.rejected),
    ):
        table = analysis.open(layout)
        if new_files := table.unseen(files):
            lines = (
                decoded
                if new_files == files
                else decode_lines(feeds.part("tick_lines", new_files))
            )
            table.append(filter_lines(lines), sources=new_files)
    return decoded.select("line_id", "outcome", *TICK_SCHEMA.names)


def hourly_tick_store(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Append both feeds, unchanged, to the tick store and return its hourly inventory.

    Idempotent: each input file is loaded only once.
    """
    analysis = Analysis(spark, data_dir, **options)
    analysis.feeds.check(*FEEDS)
    store = analysis.open(loading.TICK_STORE)
    for feed in FEEDS:
        loading.load_new_files(store, analysis.feeds, feed)
    return loading.compute_hourly_inventory(store.read())


def validate_ticks(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Quarantine ticks that fail validation, and count the violations per feed and rule."""
    analysis = Analysis(spark, data_dir, **options)
    feeds = {
        "binance_ticks": (analysis.feeds.binance, BINANCE),
        "kucoin_ticks": (analysis.feeds.kucoin, KUCOIN),
    }

    def with_table_name(table_name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(table_name).alias("table_name"), "*")

    quarantine = analysis.open(validation.QUARANTINE)
    quarantine.replace_all(
        union_all(
            with_table_name(
                name, validation.find_invalid_ticks(ticks, exchange, analysis.settings)
            )
            for name, (ticks, exchange) in feeds.items()
        )
    )
    invalid_df = quarantine.read()
    return union_all(
        with_table_name(
            name,
            validation.count_violations(
                ticks, invalid_df.where(F.col("table_name") == name)
            ),
        )
        for name, (ticks, _) in feeds.items()
    )


def merge_late_ticks(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Upsert the late deliveries into a stored copy of both feeds, and return that table."""
    analysis = Analysis(spark, data_dir, **options)
    analysis.feeds.check(*FEEDS, "late_ticks")
    table = analysis.open(deliveries.MERGED_TICKS)
    with bounded_tasks(spark, analysis.feeds.size(*FEEDS, "late_ticks")):
        for feed in FEEDS:
            loading.load_new_files(
                table,
                analysis.feeds,
                feed,
                lambda ticks: deliveries.not_superseded(ticks, table),
            )
        deliveries.merge_deliveries(table, analysis.feeds.deliveries)
    return table.read().drop("delivered_at")


def refresh_episodes_late(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Recompute the KuCoin stream minutes affected by late ticks, and return all episodes."""
    analysis = Analysis(spark, data_dir, **options)
    with analysis.tasks_for(catalog.EPISODES):
        incremental.refresh_episodes(analysis, analysis.feeds.deliveries)
    return catalog.EPISODES.published(analysis.stored(catalog.EPISODES))


def refresh_matches_late(
    spark: SparkSession,
    data_dir: str,
    clock: str = "extraction",
    **options: Unpack[AnalysisOptions],
) -> DataFrame:
    """Rematch the chunks affected by late ticks, and return the removed and added matches."""
    analysis = Analysis(spark, data_dir, **options)
    with analysis.tasks_for(catalog.MATCHES[clock]):
        return incremental.refresh_matches(analysis, analysis.feeds.deliveries, clock)


def refresh_analysis_late(
    spark: SparkSession,
    data_dir: str,
    batch_cuts: Sequence[int] = RECORDED_BATCH_CUTS,
    **options: Unpack[AnalysisOptions],
) -> DataFrame:
    """Propagate late ticks through all thirteen tables, and return the resulting fresh pairs.

    Deliveries are split into batches at the delivery times in ``batch_cuts``. Each batch preserves
    the corrections from earlier batches and runs, and leaves the tables consistent.
    """
    analysis = Analysis(spark, data_dir, **options)
    for bounds in pairwise([ALL_TIME.start, *sorted({*batch_cuts}), ALL_TIME.end]):
        batch = analysis.feeds.deliveries.where(during(Period(*bounds), "delivered_at"))
        propagation.refresh_analysis(analysis, batch)
    return catalog.DISLOCATION_MISMATCH.published(
        analysis.stored(catalog.DISLOCATION_MISMATCH)
    )


def extend_analysis_range(
    spark: SparkSession,
    data_dir: str,
    ranges: Sequence[Period] = RECORDED_RANGES,
    **options: Unpack[AnalysisOptions],
) -> DataFrame:
    """Add event-time ranges to all thirteen tables, and count rows per minute after each range.

    Rows from earlier ranges and runs are preserved, and overlaps create no duplicates. Matching,
    joins and summaries span range boundaries.
    """
    analysis = Analysis(spark, data_dir, **options)
    counts = []
    for run_number, period in enumerate(ranges, 1):
        propagation.add_range(analysis, period)
        df = union_all(
            analysis.stored(table).select(
                F.lit(run_number).alias("run_number"),
                F.lit(table.name).alias("table_name"),
                floor_time(MINUTE).alias("minute_bucket"),
            )
            for table in catalog.FULL_ANALYSIS
        )
        counts.append(
            stage(df.groupBy(*df.columns).agg(F.count("*").alias("row_count")))
        )
    return union_all(counts)


def publish_derived_tables(
    spark: SparkSession,
    data_dir: str,
    rewrite: bool = True,
    **options: Unpack[AnalysisOptions],
) -> DataFrame:
    """Publish all thirteen tables by name and path, and return an inventory of the published data.

    Missing or stale tables are materialized first. With ``rewrite``, all tables are then rewritten
    without changing their published names or paths.
    """
    analysis = Analysis(spark, data_dir, **options)
    catalog.store_missing(analysis)
    paths = publishing.register_tables(spark, analysis.out_dir)
    if rewrite:
        catalog.store_all(analysis, catalog.FULL_ANALYSIS)
    return publishing.inventory(spark, paths)


def analyse_archive_range(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Refresh the thirteen tables of one session from a large, growing archive.

    To detect changes, the job lists each feed's files for the session's hours only and compares
    them with the source files of the stored tables. Tables downstream of a changed feed are
    recomputed. Returns each table's size and whether it was ``refreshed``.
    """
    analysis = Analysis(spark, data_dir, **options)
    outdated = [
        table for table in catalog.FULL_ANALYSIS if not analysis.is_stored(table)
    ]
    changed_feeds = {
        feed
        for table in outdated
        if table.scope == catalog.SESSION
        for feed in table.feeds
    }
    to_refresh = [
        table
        for table in catalog.FULL_ANALYSIS
        if table in outdated
        or any(changed_feeds.intersection(source.feeds) for source in table.lineage)
    ]
    tables = [analysis.open(table.layout) for table in catalog.FULL_ANALYSIS]
    old_versions = [table.version for table in tables]
    catalog.store_all(analysis, to_refresh)
    refreshed_names = [
        table.layout.name
        for table, old in zip(tables, old_versions)
        if table.version != old
    ]
    refreshed = F.col("table_name").isin(refreshed_names).alias("refreshed")
    stat_columns = ["row_count", "first_time", "last_time"]
    return catalog.compute_table_extents(analysis).select(
        "table_name", refreshed, *stat_columns
    )


def absorb_new_files(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Incrementally update all thirteen tables from late-arriving feed files.

    New files are detected from each table's recorded source files. Hourly partitions that their
    ticks cannot affect are neither read nor rewritten. Returns each table's size and the run's
    ``outcome``: ``kept`` (unchanged), ``mended`` (incrementally updated), or ``built`` (fully built
    because the store was missing or the changes went beyond new files).
    """
    analysis = Analysis(spark, data_dir, **options)
    outcome = propagation.absorb_arrivals(analysis)
    return catalog.compute_table_extents(analysis).withColumn("outcome", F.lit(outcome))


def reconcile_stored_tables(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Reconcile per-group counts in the stored tables against the feeds and each other.

    Detects problems that fingerprints miss, such as a lost or duplicated file or a stale summary.
    Tables are checked as is; only those that were never stored are built first. Groups that violate
    an invariant are written to ``store_breaches``, and the result counts them per invariant.
    """
    analysis = Analysis(spark, data_dir, **options)
    missing_tables = [
        table
        for table in catalog.FULL_ANALYSIS
        if not analysis.open(table.layout).version
    ]
    with analysis.tasks_for(catalog.BINANCE_TIMING, catalog.KUCOIN_TIMING):
        catalog.store_all(analysis, missing_tables)
        check_results = stage(
            reconciliation.check_invariants(reconciliation.build_invariants(analysis))
        )
        analysis.open(reconciliation.VIOLATIONS).replace_all(
            check_results.where("group IS NOT NULL")
        )
    return reconciliation.summarize_checks(check_results)


def catalog_stored_tables(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Write DDL scripts for the inputs and the thirteen tables, and return their data dictionary.

    Up-to-date tables are not recomputed. The statistics come from querying the tables by name in a
    new Spark session that has run only the stored DDL.
    """
    analysis = Analysis(spark, data_dir, **options)
    copies = [
        analysis.open(layout) for layout in (*loading.FEED_COPIES, loading.CADENCE_COPY)
    ]
    names = [table.layout.name for table in copies]
    analysis.feeds.check(*names)
    with bounded_tasks(spark, analysis.feeds.size(*names)):
        run_concurrently(
            spark, lambda table: loading.sync_input_copy(table, analysis.feeds), copies
        )
    catalog.store_missing(analysis)
    tables = {table: table.layout.schema.names for table in copies}
    tables |= {
        analysis.open(table.layout): table.columns for table in catalog.FULL_ANALYSIS
    }
    naming.write_scripts(Folder(spark, analysis.out_dir), tables)
    new_session = spark.newSession()
    out_path = f"{create_scratch_folder(spark)}/dictionary"
    naming.run_script(new_session, analysis.out_dir)
    naming.build_data_dictionary(
        new_session, [table.layout.name for table in tables]
    ).write.parquet(out_path)
    return spark.read.parquet(out_path)


def compact_derived_tables(
    spark: SparkSession,
    data_dir: str,
    file_rows: int | None = None,
    **options: Unpack[AnalysisOptions],
) -> DataFrame:
    """Compact the stored tables into evenly sized files with sorted key ranges, and list the files.

    This lets symbol filters skip whole files. Only stored rows are read, and already compacted hours
    are left unchanged. The default target per file is a sixteenth of its table, or 500 rows.
    """
    analysis = Analysis(spark, data_dir, **options)

    def compact_table(derived: DerivedTable) -> DataFrame:
        table = analysis.open(derived.layout)
        compaction.compact(table, file_rows or compaction.default_file_rows(table))
        key_bounds = [
            F.array(
                *[F.col(bound)[key].cast("string") for key in table.layout.cluster_by]
            ).alias(bound)
            for bound in ("first_key", "last_key")
        ]
        return compaction.list_file_ranges(table).select(
            F.lit(derived.name).alias("table_name"),
            "hour_start",
            "file_number",
            "row_count",
            *key_bounds,
        )

    return union_all(run_concurrently(spark, compact_table, catalog.FULL_ANALYSIS))


def bucket_pair_tables(
    spark: SparkSession,
    data_dir: str,
    buckets: int = 16,
    **options: Unpack[AnalysisOptions],
) -> DataFrame:
    """Maintain copies of the clock comparison and relative timing tables bucketed by Binance tick.

    Deciles, fresh pairs and freshness sweeps can then join the two without a shuffle, which is
    worthwhile for repeated runs. Only changed hours are copied again. Returns each bucket's stored
    and weighted row counts, to reveal bucket skew.
    """
    analysis = Analysis(spark, data_dir, **options)
    tables = [table for table in catalog.FULL_ANALYSIS if table.bucket_by]
    catalog.store_missing(analysis, tables)

    def bucket_table(table: DerivedTable) -> DataFrame:
        stored = analysis.open(table.layout)
        ensure_buckets(stored, table.bucket_by, buckets, analysis.settings.matching)
        bucket = F.pmod(F.hash(*table.bucket_by), F.lit(buckets)).alias("bucket")
        groups = analysis.rows(table).groupBy(
            F.lit(table.name).alias("table_name"), bucket
        )
        return groups.agg(
            F.count("*").alias("stored_count"), weighted_count().alias("row_count")
        )

    return union_all(run_concurrently(spark, bucket_table, tables))


def backfill_matches(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    clock: str = "extraction",
    **options: Unpack[AnalysisOptions],
) -> DataFrame:
    """Rebuild and return one period of a stored match table, leaving its other rows unchanged."""
    analysis = Analysis(spark, data_dir, **options)
    matches = catalog.MATCHES[clock]
    target_period = period.within(analysis.settings.matching)
    table = analysis.open(matches.layout)
    if target_period:
        tick_periods = [required_tick_period(target_period, analysis.settings)]
        ticks = analysis.ticks(of=tick_periods)
        matched_df = backfill.match_period(
            ticks, target_period, clock, analysis.settings
        )
        marks = (
            None
            if analysis.is_stored(matches)
            else analysis.build_marks(matches, changed=target_period)
        )
        with bounded_tasks(spark, analysis.feeds.during(tick_periods).size(*FEEDS)):
            table.replace_period(target_period, matched_df, marks)
    return matches.published(table.read(period))


def resume_chunked_matches(
    spark: SparkSession,
    data_dir: str,
    chunks_per_step: int = 60,
    **options: Unpack[AnalysisOptions],
) -> DataFrame:
    """Backfill both match tables in steps, and return the progress records of completed chunks.

    Each step resumes from the stored progress, so a failure loses at most one step of work. The
    chunks within a step are matched in parallel.
    """
    analysis = Analysis(spark, data_dir, **options)
    while backfill.backfill_next_chunks(analysis, chunks_per_step):
        continue
    return analysis.open(backfill.MATCH_PROGRESS).read(analysis.settings.matching)
