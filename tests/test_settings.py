from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from twinclock.settings import (
    DEFAULT_SETTINGS,
    Period,
    bounding_period,
    instant,
    merge_periods,
)

periods = st.builds(
    lambda start, length: Period(start, start + length),
    st.integers(-50, 50),
    st.integers(1, 20),
)


def expand_periods(*input_periods: Period) -> set[int]:
    return {ts for period in input_periods for ts in range(period.start, period.end)}


def test_naive_timestamps_are_parsed_as_utc():
    assert (
        instant("2026-03-03 14:00")
        == instant("2026-03-03T15:00+01:00")
        == 1772546400_000000
    )


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError, match="must end after"):
        Period.between("2026-03-03 15:00", "2026-03-03 14:00")
    with pytest.raises(ValueError, match="chunk must be positive"):
        replace(DEFAULT_SETTINGS, chunk=0)


@settings(database=None)
@given(periods, st.integers(1, 9), st.integers(-9, 9))
def test_widened_returns_smallest_enclosing_grid_aligned_period(period, step, origin):
    aligned = period.widened(step, origin)
    assert (aligned.start - origin) % step == (aligned.end - origin) % step == 0
    assert (
        0 <= period.start - aligned.start < step
        and 0 <= aligned.end - period.end < step
    )


@settings(database=None)
@given(st.lists(periods))
def test_merge_periods_preserves_coverage_and_returns_non_adjacent_periods(
    input_periods,
):
    result = merge_periods(input_periods)
    assert expand_periods(*result) == expand_periods(*input_periods)
    assert all(earlier.end < later.start for earlier, later in zip(result, result[1:]))


def test_period_difference_and_bounding_period():
    assert Period(0, 9).without(Period(2, 4)) == [Period(0, 2), Period(4, 9)]
    assert Period(0, 9).without(Period(9, 12)) == [Period(0, 9)]
    assert Period(2, 4).without(Period(0, 4)) == []
    assert bounding_period([Period(5, 6), Period(0, 9), Period(12, 13)]) == Period(
        0, 13
    )
