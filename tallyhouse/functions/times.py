"""Strict date and timestamp parsing, and date arithmetic in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    regexp_replace,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
SECONDS_PER_DAY = 86_400

_DAY = r"\d{4}-\d\d-\d\d"
_INSTANT = rf"\A{_DAY}T\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"


def parse_day(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return when(text.rlike(rf"\A{_DAY}\z"), text.try_cast("date"))


def parse_dotted_day(text: Column) -> Column:
    """Parse a date in strict ``dd.MM.yyyy`` format."""
    pattern = r"\A(\d\d)\.(\d\d)\.(\d{4})\z"
    return when(
        text.rlike(pattern), regexp_replace(text, pattern, "$3-$2-$1").try_cast("date")
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp. Values without ``Z`` or an offset are ambiguous and yield null."""
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)([Z+-])", "$1:00$2")
    parsed = coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp"))
    return when(text.rlike(_INSTANT), parsed)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp, truncated to the first day of the month."""
    return trunc(utc_date(instant), "month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)
