"""Time window helpers for ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def window_start(timestamp: str, seconds: int) -> str:
    """Return SQL for the start of a timestamp's tumbling window. Drops null-timestamp rows."""
    return f"window({timestamp}, '{int(seconds)} seconds').start"


def minutes_started_before(timestamp: str) -> str:
    """Return SQL for the number of minutes from 0001-01-01 to a timestamp, rounded up."""
    elapsed = f"{timestamp} - TIMESTAMP_NTZ '0001-01-01 00:00:00'"
    return f"(({elapsed} + INTERVAL '59.999999' SECOND) DIV INTERVAL '1' MINUTE)"


def to_micros(timestamp: str) -> str:
    """Return SQL that converts a timestamp to microseconds since the Unix epoch."""
    return f"(({timestamp} - {_EPOCH}) DIV {_MICROSECOND})"


def from_micros(micros: str) -> str:
    """Return SQL for the inverse of :func:`to_micros`."""
    return f"({_EPOCH} + {micros} * {_MICROSECOND})"


def duration_to_micros(duration: timedelta) -> int:
    """Return the microseconds in a length of time, which must be from 0 to ten thousand years."""
    if not timedelta(0) <= duration <= timedelta(days=3_652_425):
        raise ValueError(
            f"a length of time must be from 0 to ten thousand years, not {duration}"
        )
    return duration // timedelta(microseconds=1)
