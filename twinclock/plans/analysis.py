"""Build and store derived tables for a given input directory, settings and output directory."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from copy import copy
from dataclasses import asdict, astuple, dataclass, field, replace
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinclock.columns import CALM, FEEDS, HIGH
from twinclock.counted import COPIES
from twinclock.functions.time import during, during_any
from twinclock.operators.joins import diff_row_counts, union_all
from twinclock.operators.ordered import NO_HOT_KEYS, HotKeys, get_max_group_rows
from twinclock.plans.given import given_size, read_external_table
from twinclock.plans.matching import crowded_chunks
from twinclock.plans.messages import upsert_deliveries
from twinclock.plans.timing import crowded_hours, crowded_minutes
from twinclock.session import bounded_tasks
from twinclock.settings import (
    ALL_TIME,
    DEFAULT_SETTINGS,
    Period,
    Settings,
    merge_periods,
)
from twinclock.sources.buckets import read_counted
from twinclock.sources.feeds import Feeds
from twinclock.sources.files import DataFile
from twinclock.sources.schemas import BIGINT, DELIVERY_COLUMNS, build_schema
from twinclock.sources.scratch import create_scratch_folder, stage, staging_scope
from twinclock.sources.sinks import WriteDistribution
from twinclock.sources.tables import TableLayout, Table
from twinclock.sources.zones import ZoneMap

log = logging.getLogger(__name__)

# Late-arriving deliveries ingested into an output directory and applied to its derived tables.
CORRECTIONS = TableLayout(
    "corrections",
    build_schema({**DELIVERY_COLUMNS, "batch": BIGINT}),
    cluster_by=("exchange", "symbol"),
    time="delivered_at",
)

# Commit metadata keys of a derived table.
RANGES = "ranges"
_BUILDS_KEY = "builds"
_COVERED_KEY = "covered"
_REGIMES_KEY = "regimes"
_VERSION_KEY = "edition"
_SUMMARIZED_KEY = "summarized"


class AnalysisOptions(TypedDict, total=False):
    """Keyword arguments that every job forwards to ``Analysis``."""

    out_dir: str | None
    settings: Settings
    given: Mapping[str, str] | None
    window: Period | None


@dataclass(frozen=True)
class Scope:
    """Defines which ticks a table depends on and which of its rows belong to an analysis.

    Attributes:
        period: name of the setting that bounds the event times of the input ticks.
        stamps: maps that period to the time range of the output rows, if the two differ.
        whole_messages: whether all ticks of a message are compared first, including those
            outside the period.
    """

    period: str = "session"
    stamps: Callable[[Period], Period] | None = None
    whole_messages: bool = False

    def span(self, settings: Settings) -> Period:
        period = getattr(settings, self.period)
        return self.stamps(period) if self.stamps else period


@dataclass(frozen=True)
class SummaryUpdate:
    """The target rows of a summary for a set of periods, plus state for its next update."""

    rows: DataFrame
    periods: Sequence[Period] = (ALL_TIME,)
    memo: dict = field(default_factory=dict)


@dataclass(frozen=True)
class SummarySpec:
    """Defines how a summary stays in sync with all of its stored input data, across runs.

    Attributes:
        groups: non-null grouping columns. Rows with the same key are replaced together.
        revise: computes a ``SummaryUpdate`` from the settings, previous state and stored inputs.
    """

    groups: Sequence[str]
    revise: Callable[..., SummaryUpdate]


@dataclass(frozen=True)
class DerivedTable:
    """A table that is computed from the feeds or from other derived tables.

    Attributes:
        layout: the storage layout.
        build: computes the rows, with a ``COPIES`` count if the layout is counted.
        inputs: the derived tables that ``build`` reads.
        feeds: the input tables that ``build`` reads.
        internal: columns stored for downstream stages and excluded from the job's result.
        zones: the zone map that repairs use to look up rows by key.
        build_in_ranges: computes the rows range-partitioned to match the file layout, so the write
            needs no extra shuffle. Returns None if that is not possible.
        bucket_by: the join key for an optional bucketed copy of the table.
    """

    layout: TableLayout
    build: Callable[["Analysis"], DataFrame]
    inputs: Sequence["DerivedTable"] = ()
    feeds: Sequence[str] = ()
    internal: Sequence[str] = ()
    scope: Scope = Scope()
    summary: SummarySpec | None = None
    zones: ZoneMap | None = None
    build_in_ranges: Callable[["Analysis"], DataFrame | None] = lambda _: None
    bucket_by: Sequence[str] = ()

    @property
    def name(self) -> str:
        return self.layout.name

    @property
    def columns(self) -> list[str]:
        return [
            name
            for name in self.layout.schema.names
            if name not in (*self.internal, COPIES)
        ]

    @property
    def depth(self) -> int:
        """Length of the longest upstream dependency chain. Tables of equal depth are independent."""
        return max((table.depth + 1 for table in self.inputs), default=0)

    @property
    def lineage(self) -> list["DerivedTable"]:
        """This table and all of its upstream derived tables."""
        return [self, *[source for table in self.inputs for source in table.lineage]]

    def published(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.select(*self.columns)


def get_regime_periods(table: Table) -> dict[str, list[Period]]:
    """Return each regime's periods, per the session and cutoff of the run that last wrote each."""
    regime_bounds = table.mark(_REGIMES_KEY, {})
    return {
        name: [Period(*bounds) for bounds in regime_bounds.get(name, [])]
        for name in (CALM, HIGH)
    }


def _non_overlapping_builds(period: Period, builds: Sequence[dict]) -> list[dict]:
    return [build for build in builds if not Period(*build["span"]).overlaps(period)]


class Analysis:
    """Provides derived tables to jobs, reusing stored results where possible.

    Each period of a stored table records a build signature (see ``recipe``): the settings and the
    input files that overlap the period. Stored rows are reused only if the signature is unchanged
    and all corrections in the output directory have been applied. A summary covers all stored
    periods, and is up to date if its inputs are up to date and have not been written to since.

    Args:
        data_dir: directory of the input tables.
        out_dir: directory of the stored tables. If omitted, output goes to scratch space and is
            kept until the application ends.
        given: externally supplied derived tables to use as is, each a Parquet path or table name.
        window: event-time filter for jobs that no setting bounds. Only matching partitions are
            listed. Derived tables still use the periods in the settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
        given: Mapping[str, str] | None = None,
        window: Period | None = None,
    ) -> None:
        self.spark = spark
        self.feeds = Feeds(spark, data_dir, out_dir)
        self.settings = settings
        self.out_dir = out_dir or create_scratch_folder(spark)
        self.given = dict(given or {})
        self.window = window
        self.batches = self.open(CORRECTIONS).version
        self._is_lasting = bool(out_dir)
        self._metric: str | None = None
        self._staged: dict[str, DataFrame] = {}
        self._corrections: dict[str, DataFrame] = {}
        self._known: dict[tuple, DataFrame | HotKeys | int] = {}

    def open(self, layout: TableLayout) -> Table:
        return layout.at(self.spark, self.out_dir)

    def as_of(self, batch_count: int) -> "Analysis":
        """Return a view of this analysis with the first ``batch_count`` correction batches."""
        view = copy(self)
        view.batches, view._staged, view._known, view._corrections = (
            batch_count,
            {},
            {},
            {},
        )
        return view

    def corrections(self, after_batch: int = 0) -> DataFrame:
        return (
            self.open(CORRECTIONS)
            .read()
            .where(F.col("batch").between(after_batch + 1, self.batches))
        )

    def with_staged_corrections(self) -> "Analysis":
        """Return a view with corrections staged per feed, valid within one staging scope.

        Staging gives Spark an accurate size estimate, so it avoids shuffling the ticks when the
        corrections are small.
        """
        view = copy(self)
        view._corrections = {feed: stage(self._corrections_of(feed)) for feed in FEEDS}
        return view

    def feeds_for(self, scope: Scope) -> Feeds:
        """Return a view of the feeds that contains all ticks in the scope."""
        view = self.feeds.during([getattr(self.settings, scope.period)])
        if not scope.whole_messages:
            return view
        # A correction can move a message into the period from any file, which rules out pruning.
        return self.feeds if self.batches else view.with_whole_messages()

    def ticks(
        self, *feeds: str, of: Scope | Iterable[Period] | None = None
    ) -> DataFrame:
        """Return the ticks of the feeds (both by default) with each exchange's corrections applied.

        Args:
            of: scope or event-time periods used to prune input files. The result may include other
                ticks, so the caller must still filter. Defaults to the analysis window.
        """
        if of is None and self.window:
            return self.in_window(self.ticks(*feeds, of=[self.window]))
        view = self.feeds
        if of is not None:
            view = self.feeds_for(of) if isinstance(of, Scope) else view.during(of)

        def read_corrected_feed(feed: str) -> DataFrame:
            df = view.table(feed)
            if not self.batches:
                return df
            return upsert_deliveries(df, self._corrections_of(feed))

        df = union_all(map(read_corrected_feed, feeds or FEEDS))
        return df.where(F.col("name") == self._metric) if self._metric else df

    def raw_ticks(self) -> DataFrame:
        """Return the ticks of both feeds within the analysis window, without corrections."""
        view = self.feeds.during([self.window]) if self.window else self.feeds
        return self.in_window(view.ticks)

    def in_window(self, df: DataFrame) -> DataFrame:
        return df.where(during(self.window)) if self.window else df

    def check_inputs(self, tables: Iterable[DerivedTable]) -> None:
        """Validate the tables' input files up front to fail fast on a schema mismatch."""
        for source in [source for table in tables for source in table.lineage]:
            self.feeds_for(source.scope).check(*source.feeds)

    def tasks_for(self, *tables: DerivedTable) -> AbstractContextManager:
        """Return a ``bounded_tasks`` context sized for the upstream files and external tables."""
        return bounded_tasks(self.spark, sum(self._input_sizes(tables).values()))

    def crowded_minutes(self, timing_table: DerivedTable) -> HotKeys | None:
        """Return the stream-minute keys too large for one task, or None for an external table."""
        if timing_table.name in self.given:
            return None
        return self._crowd(crowded_minutes, timing_table.scope, *timing_table.feeds)

    def crowded_hours(self, timing_table: DerivedTable) -> HotKeys | None:
        """Like ``crowded_minutes``, but for stream-hour keys."""
        if timing_table.name in self.given:
            return None
        return self._crowd(crowded_hours, timing_table.scope, *timing_table.feeds)

    def crowded_chunks(self) -> HotKeys:
        return self._crowd(crowded_chunks, Scope("matching"), *FEEDS)

    def recipe(self, table: DerivedTable) -> dict | None:
        """Return the build signature: settings and input fingerprints, excluding corrections.

        Returns None if the table's lineage includes an external table.
        """
        if self._rests_on_given(table):
            return None
        unused_periods = {"session", "matching"} - {
            source.scope.period for source in table.lineage
        }
        settings = {
            name: value
            for name, value in asdict(self.settings).items()
            if name not in unused_periods
        }
        fingerprints = {
            (feed, self.feeds_for(source.scope).fingerprint(feed))
            for source in table.lineage
            for feed in source.feeds
        }
        return settings | {"files": sorted(map(list, fingerprints))}

    def sources(self, table: DerivedTable) -> dict[Period, list[DataFile]]:
        """Map each completed period and added range of a table to its input files.

        A summary has no entries, because it is built from stored upstream tables.
        """
        stored_table = self.open(table.layout)
        return {
            Period(*build["span"]): sorted(
                {
                    file
                    for entry in build["recipe"]["files"]
                    for file in self.feeds.recorded(*entry)
                }
            )
            for build in stored_table.mark(RANGES, [])
            + stored_table.mark(_BUILDS_KEY, [])
        }

    def covered(self, table: DerivedTable) -> list[Period]:
        """Return the periods of the table written by any run, regardless of build signature."""
        return [
            Period(*bounds) for bounds in self.open(table.layout).mark(_COVERED_KEY, [])
        ]

    def build_marks(self, table: DerivedTable, changed: Period | None = None) -> dict:
        """Return commit metadata for a full build, or for a partial update of period ``changed``."""
        span = table.scope.span(self.settings)
        stored_table = self.open(table.layout)
        builds = _non_overlapping_builds(span, stored_table.mark(_BUILDS_KEY, []))
        if not changed and (signature := self.recipe(table)):
            builds.append(
                {"span": astuple(span), "recipe": signature, "batches": self.batches}
            )
            for source in table.lineage:
                for feed in source.feeds:
                    self.feeds_for(source.scope).record(feed)
        return {
            _BUILDS_KEY: builds,
            RANGES: _non_overlapping_builds(
                changed or span, stored_table.mark(RANGES, [])
            ),
            _COVERED_KEY: list(
                map(astuple, merge_periods([changed or span, *self.covered(table)]))
            ),
            _REGIMES_KEY: self._regimes_with(span, stored_table),
            _VERSION_KEY: stored_table.mark(_VERSION_KEY, 0) + 1,
            _SUMMARIZED_KEY: {},
        }

    def reflected(self, table: DerivedTable) -> int | None:
        """Return the number of correction batches applied, or None if no stored build matches."""
        build = self._finished(table)
        return (
            build["batches"]
            if build and build["recipe"] == self.recipe(table)
            else None
        )

    def arrivals(self, table: DerivedTable) -> set[tuple[str, DataFile]] | None:
        """Return (feed, file) pairs for tick files not yet ingested into the stored table.

        Returns None if the table is not stored, or if anything else has changed: a setting, the
        corrections, the cadence, or a previously ingested file.
        """
        build = self._finished(table)
        signature = self.recipe(table)
        if not build or not signature or build["batches"] != self.batches:
            return None
        if build["recipe"] | {"files": signature["files"]} != signature:
            return None
        ingested_files = {
            (feed, file)
            for feed, fingerprint in build["recipe"]["files"]
            for file in self.feeds.recorded(feed, fingerprint)
        }
        current_files = {
            (feed, file)
            for source in table.lineage
            for feed in source.feeds
            for file in self.feeds_for(source.scope).files(feed)
        }
        is_append_only = ingested_files <= current_files and all(
            feed in FEEDS for feed, _ in current_files - ingested_files
        )
        return current_files - ingested_files if is_append_only else None

    def is_stored(self, table: DerivedTable) -> bool:
        if table.summary:
            return self.is_abreast(table) and all(map(self.is_stored, table.inputs))
        return self.reflected(table) == self.batches

    def is_abreast(self, summary: DerivedTable) -> bool:
        """Return whether a summary is in sync with its stored inputs."""
        return self.open(summary.layout).mark(_SUMMARIZED_KEY, {}).get(
            "basis"
        ) == self._basis(summary)

    def stored(self, table: DerivedTable) -> DataFrame:
        """Read this analysis's period of the stored table as is, including duplicate rows."""
        return self.open(table.layout).read(table.scope.span(self.settings))

    def written(self, table: DerivedTable) -> DataFrame | None:
        """Return the table's external, stored or staged rows, or None if they must be computed."""
        if table.name in self.given:
            source = self.given[table.name]
            return read_external_table(
                self.spark, source, table.layout, table.columns, self.settings
            )
        if not self.is_stored(table):
            return self._staged.get(table.name)
        if not table.layout.counted:
            return self.stored(table)
        span = table.scope.span(self.settings)
        return read_counted(self.open(table.layout), table.bucket_by, [span]).where(
            during(span)
        )

    def rows(self, table: DerivedTable) -> DataFrame:
        """Read or compute the table's rows, with a ``COPIES`` count if its layout is counted."""
        if (materialized_df := self.written(table)) is not None:
            return materialized_df
        return self._once(table.name, lambda: self._build(table))

    def matched_metric(self) -> "Analysis":
        """Return a view that computes per-stream tables only for the metric used in matching."""
        view = copy(self)
        view._metric = self.settings.metric
        return view

    def matched_rows(self, table: DerivedTable) -> DataFrame:
        return (
            self.matched_metric()
            .rows(table)
            .where(F.col("name") == self.settings.metric)
        )

    def shared(self, table: DerivedTable) -> DataFrame:
        """Like ``rows``, but stage the result so that later uses do not recompute it."""
        if self.written(table) is None:
            self._staged[table.name] = stage(self.rows(table))
        return self.written(table)

    def store(self, table: DerivedTable) -> DataFrame:
        """Compute the table, overwrite its period in storage, and read it back.

        If later runs may extend a summary, its input tables are stored as well.
        """
        log.info("building %s", table.name)
        if self._summarizes_store(table):
            for source in sorted(table.inputs, key=lambda source: source.depth):
                self.ensure(source)
            self.summarize(table)
        else:
            self._replace_period(table)
        return table.published(self.stored(table))

    def ensure(self, table: DerivedTable) -> DataFrame:
        """Return the stored rows, building them first if they are missing or stale."""
        if not self.is_stored(table):
            self.store(table)
        return self.stored(table)

    def summarize(self, table: DerivedTable) -> None:
        """Refresh a summary from its stored inputs, replacing only the groups that changed."""
        stored_table = self.open(table.layout)
        group_keys = list(table.summary.groups)
        inputs = [self.open(source.layout) for source in table.inputs]
        state = stored_table.mark(_SUMMARIZED_KEY, {}).get("memo", {})
        with staging_scope(self.spark), bounded_tasks(self.spark):
            update = table.summary.revise(self.settings, state, *inputs)
            new_df = update.rows.select(*table.layout.schema.names)
            metadata = {
                _SUMMARIZED_KEY: {"basis": self._basis(table), "memo": update.memo}
            }
            if not stored_table.files(update.periods):
                return stored_table.append(new_df, metadata)
            existing_df = stored_table.read_around(update.periods).where(
                during_any(update.periods)
            )
            new_df = stage(new_df)
            changed_keys = stage(
                diff_row_counts(existing_df, new_df).select(*group_keys)
            )
            updated_df = new_df.join(changed_keys, group_keys, "left_semi")
            stored_table.replace_groups(
                changed_keys, updated_df, update.periods, metadata
            )

    def _replace_period(self, table: DerivedTable) -> None:
        span = table.scope.span(self.settings)
        # Staged data is freed after the commit, so build on a copy to avoid caching stale references.
        builder = copy(self)
        builder._staged, builder._known = dict(self._staged), dict(self._known)
        with staging_scope(self.spark), self.tasks_for(table):
            layout = replace(table.layout, dealing=WriteDistribution.IN_PLACE)
            if (df := table.build_in_ranges(builder)) is None:
                layout, df = table.layout, builder._build(table)
            predicate = during(span, layout.time)
            self.open(layout).replace_where(
                predicate, df, [span], self.build_marks(table)
            )
        if table.zones and self._is_lasting:
            table.zones.update(self.open(table.layout), span)

    def _corrections_of(self, feed: str) -> DataFrame:
        if feed in self._corrections:
            return self._corrections[feed]
        return self.corrections().where(F.col("exchange") == FEEDS[feed])

    def _finished(self, table: DerivedTable) -> dict | None:
        """Return the table's last completed build record for this analysis's period, if any."""
        span = table.scope.span(self.settings)
        builds = self.open(table.layout).mark(_BUILDS_KEY, [])
        return next((build for build in builds if Period(*build["span"]) == span), None)

    def _input_sizes(self, tables: Iterable[DerivedTable]) -> dict[DataFile | str, int]:
        """Return each input's size in bytes, without listing files upstream of external tables."""
        sizes = {}
        for table in tables:
            if source := self.given.get(table.name):
                sizes[source] = self._given_size(source)
                continue
            sizes |= self._input_sizes(table.inputs)
            for feed in table.feeds:
                sizes |= self.feeds_for(table.scope).sizes(feed)
        return sizes

    def _given_size(self, source: str) -> int:
        return self._once((given_size, source), lambda: given_size(self.spark, source))

    def _rests_on_given(self, table: DerivedTable) -> bool:
        return any(source.name in self.given for source in table.lineage)

    def _summarizes_store(self, table: DerivedTable) -> bool:
        if not table.summary or self._rests_on_given(table):
            return False
        return self._is_lasting or all(map(self.is_stored, table.inputs))

    def _basis(self, summary: DerivedTable) -> list:
        versions = [
            self.open(source.layout).mark(_VERSION_KEY) for source in summary.inputs
        ]
        return [*versions, self.settings.persistent_length]

    def _regimes_with(
        self, span: Period, stored_table: Table
    ) -> dict[str, list[tuple]]:
        cutoff, regimes = self.settings.regime_cut, {}
        regime_spans = {
            CALM: Period(ALL_TIME.start, cutoff),
            HIGH: Period(cutoff, ALL_TIME.end),
        }
        for name, stored_periods in get_regime_periods(stored_table).items():
            unchanged_periods = [
                part for period in stored_periods for part in period.without(span)
            ]
            periods = merge_periods(
                filter(None, [*unchanged_periods, span.within(regime_spans[name])])
            )
            regimes[name] = list(map(astuple, periods))
        return regimes

    def _once(self, cache_key, compute: Callable):
        if (cache_key, self._metric) not in self._known:
            self._known[cache_key, self._metric] = compute()
        return self._known[cache_key, self._metric]

    def _crowd(
        self, find_hot_keys: Callable[..., HotKeys], scope: Scope, *feeds: str
    ) -> HotKeys:
        """Detect and cache hot keys per grouping, skipping detection if all ticks fit in one group."""
        tick_count = sum(map(self.feeds_for(scope).row_count, feeds))
        if not self.batches and tick_count <= get_max_group_rows(self.spark):
            return NO_HOT_KEYS
        return self._once(
            (find_hot_keys, feeds),
            lambda: find_hot_keys(self.ticks(*feeds, of=scope), self.settings),
        )

    def _build(self, table: DerivedTable) -> DataFrame:
        return table.build(self).select(*table.layout.schema.names)
