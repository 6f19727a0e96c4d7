"""UTC date and time arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import date

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_WEEK = 168 * MICROS_PER_HOUR


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_midnight(day: date) -> str:
    """Return midnight UTC on a Python date as a timestamp literal, allowing predicate pushdown."""
    return f"TIMESTAMP '{day}T00:00:00Z'"


def week_start(day: str) -> str:
    """Return the Monday on or before a date."""
    return f"date_sub({day}, weekday({day}))"


def micros_between(start: str, end: str) -> str:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return f"(unix_micros({end}) - unix_micros({start}))"
