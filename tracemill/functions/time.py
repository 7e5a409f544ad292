"""Instants written as ISO-8601 text, and latencies between them.

Trace dates look like ``2020-03-25T15:41:01.365287Z``: UTC, a ``Z`` suffix and
0 to 9 fraction digits. Latencies are whole milliseconds: the two instants are
subtracted in microseconds (finer digits dropped) and the difference is
truncated toward zero, so 600.795 ms gives 600 and -1.5 ms gives -1.

Hours and days are computed from epoch microseconds, so they are UTC
whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted date form: seconds precision, an optional 1-9 digit fraction, Z.
ISO_INSTANT_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"
_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"

MICROS_PER_MS = 1_000
MICROS_PER_HOUR = 3_600_000_000
SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant_micros(date: Column | str) -> Column:
    """Epoch microseconds of an ISO-8601 UTC date, or null if it is not one.

    The whole seconds are parsed by Spark (which rejects impossible calendar
    values such as February 30) and the fraction is added as an exact integer.
    """
    d = _col(date)
    whole = F.try_to_timestamp(F.concat(F.substring(d, 1, 19), F.lit("Z")), F.lit(_SECONDS_FORMAT))
    fraction = F.regexp_extract(d, r"\.(\d{1,9})Z$", 1)
    fraction_us = F.when(fraction == "", F.lit(0)).otherwise(
        F.substring(F.rpad(fraction, 6, "0"), 1, 6).cast("long")
    )
    return F.when(d.rlike(ISO_INSTANT_REGEX), F.unix_micros(whole) + fraction_us)


def is_iso_instant(date: Column | str) -> Column:
    """True when the text is an ISO-8601 UTC date naming a real instant."""
    return F.coalesce(instant_micros(date).isNotNull(), F.lit(False))


def instant_of(date: Column | str) -> Column:
    """The date as a timestamp, kept to microseconds."""
    return F.timestamp_micros(instant_micros(date))


def micros_between_ms(start_us: Column, end_us: Column) -> Column:
    """Whole milliseconds from one microsecond instant to another, toward zero."""
    diff = end_us - start_us
    # % keeps the dividend's sign, so diff - diff % 1000 is a multiple of 1000
    # on the same side of zero: dividing it is exact truncation toward zero.
    return ((diff - diff % MICROS_PER_MS) / MICROS_PER_MS).cast("long")


def latency_ms(start_date: Column | str, end_date: Column | str) -> Column:
    """Signed whole milliseconds from one ISO date to another."""
    return micros_between_ms(instant_micros(start_date), instant_micros(end_date))


def hour_of(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def day_of(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))
