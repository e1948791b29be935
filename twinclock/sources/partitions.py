"""Infer event-time ranges from a feed's partition directory names.

A partition value can be a full UTC timestamp or add one time component to its parent partitions.
All of these paths identify the same hour::

    hour=2026030314
    hour=2026-03-03 14%3A00%3A00
    date=2026-03-03/hour=14
    year=2026/month=3/day=3/hour=14

Unrecognised directory names do not constrain the time range.
"""

import re
from calendar import isleap, monthrange
from datetime import datetime
from urllib.parse import unquote

from twinclock.settings import ALL_TIME, DAY, EPOCH, HOUR, MINUTE, Period, instant

# Number of leading YYYYMMDDHHMM digits determined at each partition level.
_DIGITS_BY_PARTITION_KEY = {
    "year": 4,
    "month": 6,
    "day": 8,
    "date": 8,
    "dt": 8,
    "hour": 10,
    "minute": 12,
}
_MIN_TIMESTAMP_DIGITS = "000001010000"


def _parse_timestamp_digits(path: str) -> str:
    timestamp_digits = ""
    for key, value in re.findall(r"(?:^|/)([a-z]+)=([\d :T-]+)(?=/|$)", unquote(path)):
        digits = re.sub(r"\D", "", value)
        precision = _DIGITS_BY_PARTITION_KEY.get(key, 0)
        if len(timestamp_digits) + 2 == precision and 0 < len(digits) <= 2:
            timestamp_digits += digits.zfill(2)
        elif len(timestamp_digits) < precision <= len(digits) and not digits[
            precision:
        ].strip("0"):
            timestamp_digits = digits[:precision]
    return timestamp_digits


def infer_partition_period(path: str) -> Period:
    """Return the event-time range implied by a path relative to its feed's root directory."""
    timestamp_digits = _parse_timestamp_digits(path)
    padded_digits = timestamp_digits + _MIN_TIMESTAMP_DIGITS[len(timestamp_digits) :]
    try:
        start = datetime(
            int(padded_digits[:4]),
            *[int(padded_digits[i : i + 2]) for i in (4, 6, 8, 10)]
        )
    except ValueError:
        return ALL_TIME
    # Unix timestamps in seconds can be misread as dates in earlier centuries.
    if start.year < EPOCH.year:
        return ALL_TIME
    duration_by_precision = {
        4: (365 + isleap(start.year)) * DAY,
        6: monthrange(start.year, start.month)[1] * DAY,
        8: DAY,
        10: HOUR,
        12: MINUTE,
    }
    return Period(
        instant(start), instant(start) + duration_by_precision[len(timestamp_digits)]
    )
