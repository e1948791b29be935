"""Layouts and loading helpers for the tick store, rejected lines and stored input copies."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinclock.columns import EXTRACTION, FEEDS, STREAM_KEY, TIME
from twinclock.functions.time import floor_time
from twinclock.settings import HOUR
from twinclock.sources.feeds import Feeds
from twinclock.sources.lines import ACCEPTED
from twinclock.sources.schemas import (
    CADENCE_SCHEMA,
    LINE_COLUMNS,
    STRING,
    TICK_SCHEMA,
    build_schema,
)
from twinclock.sources.tables import TableLayout, Table

TICK_STORE = TableLayout("ticks", TICK_SCHEMA, cluster_by=STREAM_KEY)
REJECTED_LINES = TableLayout(
    "rejected_lines",
    build_schema({**LINE_COLUMNS, "outcome": STRING}),
    cluster_by=("outcome",),
    time="logged_at",
)

CADENCE_COPY = TableLayout(
    "kucoin_cadence", CADENCE_SCHEMA, cluster_by=("symbol", "name", "regime"), time=None
)
FEED_COPIES = tuple(
    TableLayout(feed, TICK_SCHEMA, cluster_by=STREAM_KEY) for feed in FEEDS
)


def load_new_files(
    table: Table,
    feeds: Feeds,
    name: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Append rows from the input files that have not yet been loaded into the table."""
    if files := table.unseen(feeds.files(name)):
        df = feeds.part(name, files)
        table.append(transform(df) if transform else df, sources=files)


def sync_input_copy(table: Table, feeds: Feeds) -> None:
    """Sync the stored copy of an input: append if files were only added, otherwise overwrite."""
    name = table.layout.name
    old_fingerprint = table.mark("files")
    marks = {"files": feeds.fingerprint(name)}
    if old_fingerprint == marks["files"]:
        return
    feeds.record(name)
    loaded = set(feeds.recorded(name, old_fingerprint) if old_fingerprint else ())
    files = set(feeds.files(name))
    if loaded <= files:
        table.append(feeds.part(name, sorted(files - loaded)), marks)
    else:
        table.replace_all(feeds.part(name, sorted(files)), marks)


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("outcome") == ACCEPTED)


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("outcome") != ACCEPTED)


def compute_hourly_inventory(ticks: DataFrame) -> DataFrame:
    """Return tick counts and the event-time range per hour and stream."""
    return ticks.groupBy(floor_time(HOUR).alias("hour_start"), *STREAM_KEY).agg(
        F.count("*").alias("row_count"),
        F.count(EXTRACTION).alias("extracted_count"),
        F.min(TIME).alias("first_time"),
        F.max(TIME).alias("last_time"),
    )
