"""Reading-window timestamps.

Feeds write times as ``yyyy-MM-ddTHH:mm`` with an optional ``:ss`` and a
``Z`` or ``+HH:MM`` offset. Only that form is accepted; fractional seconds,
bare dates and free text count as missing. The stored hour relabels the
written wall-clock hour as UTC (the offset is dropped, not applied), which
is how the original collector bucketed readings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted window-time form: date, 'T', hour and minute, optional seconds,
# then 'Z' or a +HH:MM / -HH:MM offset.
WINDOW_TIME_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?(Z|[+-][0-9]{2}:[0-9]{2})\z"

STALE_AFTER_HOURS = 2.0


def parse_window_time(s: Column) -> Column:
    """UTC instant of a window time string (offset applied); NULL if not accepted.

    Seconds are filled in where they are left out, as a cast needs them; it
    takes a fraction of the time of parsing by a pattern.
    """
    with_seconds = F.when(F.substring(s, 17, 1) == ":", s).otherwise(
        F.concat(F.substring(s, 1, 16), F.lit(":00"), F.substring(s, 17, 6)))
    return F.when(s.rlike(WINDOW_TIME_FORM), with_seconds.try_cast("timestamp"))


def written_hour(s: Column) -> Column:
    """The date and hour digits of an accepted window time as written, read as a UTC hour (offset ignored)."""
    return F.concat(F.substring(s, 1, 13), F.lit(":00:00")).try_cast("timestamp")


def hours_between(later: Column, earlier: Column) -> Column:
    """Signed difference of two instants in hours, as double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def floor_hour(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def whole_hours(later: Column, earlier: Column) -> Column:
    """Whole hours from ``earlier`` to ``later``, rounded down, as int."""
    return F.floor(hours_between(later, earlier)).cast("int")
