"""Timestamp parsing, formatting and bucketing. The session time zone must be UTC."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    expr,
    floor,
    lit,
    regexp_replace,
    timestamp_millis,
    timestamp_seconds,
    unix_millis,
    unix_seconds,
    when,
)

SECOND, MINUTE, HOUR, DAY = 1, 60, 3600, 86400

# An ISO-8601 date, optionally with a time and an offset, or a date and time without separators.
# Spark's cast alone would also accept a bare year, or a bare time (using the current date).
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)?"
_ISO_8601 = (
    r"^(?!0000)\d{4}"
    rf"(?:-\d\d-\d\d(?:[T ]\d\d(?::\d\d(?::\d\d(?:[.,]\d+)?)?)?{_OFFSET})?"
    rf"|\d\d\d\dT\d\d(?:\d\d(?:\d\d(?:[.,]\d+)?)?)?{_OFFSET})\z"
)

# Regex replacements that normalize less common ISO-8601 forms into one that Spark can cast.
_ISO_REPLACEMENTS = [
    (r"^(\d{4})(\d\d)(\d\d)", "$1-$2-$3"),
    (r"(T\d\d)(\d\d)", "$1:$2"),
    (r"(T\d\d:\d\d)(\d\d)", "$1:$2"),
    (r"([T ]\d\d)(?=[Z+-])", "$1:00"),
    (r"([T ]\d\d:\d\d)(?=[Z+-])", "$1:00"),
    (",", "."),
]


def parse_timestamp(text: Column) -> Column:
    """Parse ISO-8601 text to a millisecond timestamp, or null if invalid. No offset means UTC."""
    normalized = text
    for pattern, replacement in _ISO_REPLACEMENTS:
        normalized = regexp_replace(normalized, pattern, replacement)
    parsed = coalesce(text.try_cast("timestamp"), normalized.try_cast("timestamp"))
    return when(text.rlike(_ISO_8601), truncate_to_millis(parsed))


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string to a date, or null if invalid."""
    return when(text.rlike(r"^\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def truncate_to_millis(ts: Column | str) -> Column:
    """Truncate a timestamp to milliseconds, the precision of a reading's key."""
    return timestamp_millis(unix_millis(ts))


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as ISO-8601, e.g. ``2025-11-03T08:05:00.040Z``."""
    return date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def period_number(ts: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of the given length from the Unix epoch to ``ts``."""
    return floor(unix_seconds(ts) / seconds)


def period_start(ts: Column | str, seconds: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned period of the given length."""
    return timestamp_seconds(period_number(ts, seconds) * seconds)


def duration(seconds: int) -> Column:
    """Return an interval literal to add to timestamps or compare with their difference."""
    return expr(f"INTERVAL {seconds:d} SECONDS")


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC, not local time."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))
