"""Analysis settings: the time range to process and how it is split."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# All durations are integer microseconds, the same unit as a tick's two clocks.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def instant(moment: str | datetime) -> int:
    """Convert a datetime or ISO 8601 string to epoch microseconds, treating naive values as UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=UTC)
    return (moment - EPOCH) // timedelta(microseconds=1)


@dataclass(frozen=True, order=True)
class Period:
    """The half-open interval ``[start, end)`` in epoch microseconds."""

    start: int
    end: int

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(f"a period must end after it starts: {self}")

    @classmethod
    def between(cls, start: str | datetime, end: str | datetime) -> "Period":
        return cls(instant(start), instant(end))

    def overlaps(self, other: "Period") -> bool:
        return self.start < other.end and other.start < self.end

    def covers(self, other: "Period") -> bool:
        return self.start <= other.start and other.end <= self.end

    def within(self, other: "Period") -> "Period | None":
        """Return the intersection of the two periods, or None if they do not overlap."""
        start = max(self.start, other.start)
        end = min(self.end, other.end)
        return Period(start, end) if start < end else None

    def without(self, other: "Period") -> list["Period"]:
        """Subtract ``other`` from this period and return the remaining intervals."""
        bounds = (self.start, min(self.end, other.start)), (
            max(self.start, other.end),
            self.end,
        )
        return [Period(start, end) for start, end in bounds if start < end]

    def widened(self, step: int, origin: int = 0) -> "Period":
        """Round the start down and the end up to multiples of ``step`` from ``origin``."""
        start_padding = (self.start - origin) % step
        end_padding = (origin - self.end) % step
        return Period(self.start - start_padding, self.end + end_padding)


ALL_TIME = Period.between(datetime.min, datetime.max)


def merge_periods(periods: Iterable[Period]) -> list[Period]:
    """Merge overlapping or adjacent periods and return them sorted by start time."""
    merged: list[Period] = []
    for period in sorted(periods):
        if merged and period.start <= merged[-1].end:
            merged[-1] = Period(merged[-1].start, max(merged[-1].end, period.end))
        else:
            merged.append(period)
    return merged


def bounding_period(periods: Iterable[Period]) -> Period:
    """Return the shortest period that covers all the given periods."""
    merged = merge_periods(periods)
    return Period(merged[0].start, merged[-1].end)


@dataclass(frozen=True)
class Settings:
    """Analysis parameters. The defaults describe the recorded session of 3 March 2026.

    Attributes:
        session: event-time range covered by the per-stream jobs.
        matching: event-time range matched across exchanges. Chunks are aligned to its start.
        regime_cut: start time of the ``high`` regime; earlier events are ``calm``.
        chunk: matching chunk duration. A tick is matched within its own and the previous chunk.
        metric: the metric that is matched across exchanges.
        persistent_length: minimum number of messages for a run to count as persistent.
        freshness_factor: a matched tick is fresh while its age is below this many median gaps.
        stall_lag: minimum extraction lag for a tick to count as stalled.
        holdout_from: start time of the holdout set. Models are trained on earlier events.
    """

    session: Period = Period.between("2026-03-03 14:00", "2026-03-03 15:00")
    matching: Period = Period.between("2026-03-03 14:00", "2026-03-03 14:55")
    regime_cut: int = instant("2026-03-03 14:30")
    chunk: int = 30 * SECOND
    metric: str = "mid_price"
    persistent_length: int = 3
    freshness_factor: float = 10
    stall_lag: int = 100 * MILLISECOND
    holdout_from: int = instant("2026-03-03 14:45")

    def __post_init__(self) -> None:
        for name in ("chunk", "persistent_length", "freshness_factor", "stall_lag"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive, not {getattr(self, name)}")


DEFAULT_SETTINGS = Settings()
