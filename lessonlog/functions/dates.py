"""Day arithmetic on epoch seconds that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 and of 9999-12-31 23:59:59 UTC: the span a DATE holds.
MIN_SECONDS = -62135596800
MAX_SECONDS = 253402300799
# Epoch seconds that a TIMESTAMP, which counts microseconds in 64 bits, can hold on either side of 1970.
TIMESTAMP_SECONDS = 9223372036854


def utc_day(seconds: Column) -> Column:
    """UTC calendar day (DATE) of epoch seconds; NULL outside years 1-9999."""
    ok = seconds.between(MIN_SECONDS, MAX_SECONDS)
    return F.when(ok, F.date_from_unix_date(F.floor(seconds / 86400).cast("int")))


def local_day(seconds: Column, tz: str = "UTC") -> Column:
    """Calendar day (DATE) of epoch seconds in the time zone ``tz``."""
    if tz.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        return utc_day(seconds)
    ok = seconds.between(MIN_SECONDS + 86400, MAX_SECONDS - 86400)
    wall_utc = F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.when(ok, F.convert_timezone(F.lit("UTC"), F.lit(tz), wall_utc).cast("date"))


def utc_hour_start(seconds: Column) -> Column:
    """Start of the UTC hour holding epoch seconds, as a TIMESTAMP; NULL if no TIMESTAMP can hold it."""
    start = seconds - F.pmod(seconds, F.lit(3600))
    return F.when(start.between(1 - TIMESTAMP_SECONDS, TIMESTAMP_SECONDS - 1), F.timestamp_seconds(start))


def day_number(seconds: Column) -> Column:
    """Whole UTC days since 1970-01-01 of epoch seconds, for any year."""
    return F.floor(seconds / 86400)


def day_text(day: Column, pattern: str = "yyyyMMdd") -> Column:
    """Format a DATE as text; a DATE is formatted the same in every session zone."""
    return F.date_format(day, pattern)


def parse_day(text: Column, pattern: str = "yyyyMMdd") -> Column:
    """DATE of a text that is exactly a real calendar day in ``pattern``, else NULL."""
    d = F.try_to_date(text, pattern)
    return F.when(F.date_format(d, pattern) == text, d)
