"""Time arithmetic on exact microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Gold window length (minutes) and the anomaly lookback span (hours).
WINDOW_MINUTES = 5
LOOKBACK_HOURS = 6


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nanos_to_timestamp(text: Column) -> Column:
    """Epoch nanoseconds given as integer text -> timestamp, cut exactly to µs.

    Anything that is not an optionally signed run of digits (a float, an
    exponent, ``n/a``) or that overflows a long gives NULL.  The division is
    integral, so no precision is lost through a double.
    """
    nanos = F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))
    return F.timestamp_micros(F.call_function("div", nanos, F.lit(1000).cast("bigint")))


def micros(ts: Column | str) -> Column:
    return F.unix_micros(col_(ts))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(micros(ts) / MICROS_PER_DAY).cast("int"))


def floor_to(ts: Column | str, step_micros: int) -> Column:
    """Start of the epoch-aligned bucket of ``step_micros`` holding ``ts``."""
    m = micros(ts)
    return F.timestamp_micros(
        m - F.pmod(m, F.lit(step_micros).cast("bigint"))
    )


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference of two instants in (fractional) seconds."""
    return (micros(later) - micros(earlier)) / float(MICROS_PER_SECOND)
