"""Timestamp parsing and arithmetic on ``timestamp_ntz`` columns.

Readings carry naive local time. Every value is parsed on its own: a pattern check guards a
``try_cast`` so blank text, words and impossible dates (day 31 of a 30-day month, hour 25) become
null, and no value's format influences another's.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO 8601 local date-time with 'T' or a space and up to six fraction digits.
ISO_LOCAL_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
# The results table writes a space, never 'T'.
SPACED_LOCAL_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

_EPOCH_TEXT = "1970-01-01 00:00:00"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_local_timestamp(c: Column | str, pattern: str = ISO_LOCAL_PATTERN) -> Column:
    """Parse text into ``timestamp_ntz``; anything that is not a valid date-time gives null."""
    c = F.col(c) if isinstance(c, str) else c
    text = _strip(c)
    return F.when(text.rlike(pattern), text.try_cast(T.TimestampNTZType()))


def parse_result_timestamp(c: Column | str) -> Column:
    """Parse the results table's ``YYYY-MM-DD HH:MM:SS[.ffffff]`` text."""
    return parse_local_timestamp(c, SPACED_LOCAL_PATTERN)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_TEXT).cast(T.TimestampNTZType()), ts)


def hour_start(ts: Column) -> Column:
    """The start of the clock hour that a ``timestamp_ntz`` lies in."""
    return F.timestamp_add("MICROSECOND", -F.pmod(epoch_micros(ts), F.lit(MICROS_PER_HOUR)), ts)


def minutes_between(earlier: Column, later: Column) -> Column:
    """Fractional minutes from ``earlier`` to ``later``, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(float(MICROS_PER_MINUTE))


def days_before(ts: Column, days: float) -> Column:
    """``ts`` minus a whole or fractional number of days."""
    return F.timestamp_add("MICROSECOND", F.lit(-int(round(days * MICROS_PER_DAY))), ts)


def as_ntz(value) -> Column:
    """A literal ``timestamp_ntz`` from a naive datetime, a date or ISO text.

    Values go through text so the session time zone never shifts them.
    """
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(str(value)).cast(T.TimestampNTZType())
