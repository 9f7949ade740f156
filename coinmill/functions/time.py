"""Zone-less time helpers (all times are ``timestamp_ntz``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _exact_seconds(start: Column, end: Column) -> Column:
    """Seconds between two zone-less times, with their fraction.

    A difference of zone-less times is an interval that no clock change touches;
    ``timestamp_diff`` would read both as times of the session's zone.
    """
    return (end - start).cast("interval second").cast("decimal(24,6)")


def micros_between(start: Column, end: Column) -> Column:
    """Whole microseconds from ``start`` to ``end``."""
    return (_exact_seconds(start, end) * F.lit(MICROS_PER_SECOND)).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return _exact_seconds(start, end).cast("long")


EPOCH = "1970-01-01 00:00:00"


def hour_of(ts: Column) -> Column:
    """The time truncated to the hour, still zone-less.

    Works on the microsecond count from the epoch rather than ``date_trunc``,
    which would pass through the session time zone.
    """
    into_hour = F.pmod(micros_between(F.lit(EPOCH).cast("timestamp_ntz"), ts),
                       F.lit(MICROS_PER_HOUR))
    return F.timestamp_add("MICROSECOND", -into_hour, ts)


def day_start(ts: Column) -> Column:
    """Midnight at the start of the time's calendar day."""
    return F.to_date(ts).cast("timestamp_ntz")


def hour_bucket(ts: Column, hours: float = 1.0) -> Column:
    """Hours, or spans of ``hours``, since the epoch: a bucket for spreading one asset's rows."""
    return F.floor(micros_between(F.lit(EPOCH).cast("timestamp_ntz"), ts)
                   / F.lit(max(1, int(hours * MICROS_PER_HOUR)))).cast("long")
