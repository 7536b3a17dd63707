"""Time parsing and arithmetic, all in UTC and at millisecond or microsecond precision."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 UTC instant ending in Z with 0 to 6 fraction digits, as audit records carry it.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z\z"
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# Log-style stamp: yyyy-MM-dd HH:mm:ss,SSS (read as UTC).
LOG_STAMP_PATTERN = r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})"
LOG_STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"

MS_PER_HOUR = 3_600_000


def to_utc_datetime(value) -> _dt.datetime:
    """A timestamp parameter (datetime or ISO text) as an aware UTC datetime."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def epoch_millis(value) -> int:
    """Exact epoch milliseconds of a timestamp parameter (sub-millisecond digits dropped)."""
    delta = to_utc_datetime(value) - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return micros // 1000


def timestamp_literal(value) -> Column:
    """A timestamp parameter as a literal column."""
    return F.lit(to_utc_datetime(value)).cast("timestamp")


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 UTC text (0 to 6 fraction digits, trailing Z) as a timestamp; null otherwise."""
    return F.when(text.rlike(ISO_UTC_PATTERN), F.try_to_timestamp(text, F.lit(ISO_UTC_FORMAT)))


def millis_of(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, sub-millisecond digits dropped (floor)."""
    return F.unix_millis(ts.cast("timestamp"))


def truncating_div(numerator: Column, denominator: int) -> Column:
    """Integer division truncated toward zero, like SQL ``div`` on whole numbers.

    The quotient of two integers below 2**53 is correctly rounded as a double and lies
    at least 1/denominator away from the next integer, so the cast truncates exactly.
    """
    return (numerator.cast("double") / F.lit(float(denominator))).cast("long")


def whole_hours_between(ms: Column, as_of_ms: int) -> Column:
    """Signed whole hours from ``as_of`` to ``ms``, truncated toward zero (the past is negative)."""
    return truncating_div(ms - F.lit(int(as_of_ms)), MS_PER_HOUR)


def first_log_stamp_text(line: Column) -> Column:
    """Text of the leftmost log-style stamp in a line, or null when there is none."""
    found = F.regexp_extract(line, LOG_STAMP_PATTERN, 1)
    return F.when(found != "", found)


def parse_log_stamp(text: Column) -> Column:
    """A log-style stamp as a UTC timestamp; null when it is not a real date and time."""
    return F.try_to_timestamp(text, F.lit(LOG_STAMP_FORMAT))
