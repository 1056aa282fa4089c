"""Date and timestamp helpers for crash reports, all independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ISO 8601 formats that senders use: a date with optional time, fractional seconds and offset.
# Spark's cast is much more lenient, accepting "2024", padded strings and time zone names.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d"
    r"(?:[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
    r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?)?\z"
)


def event_date(text: Column) -> Column:
    """Extract the local date from a timestamp string, ignoring its offset; null if invalid.

    ``2024-02-01T23:30:00-05:00`` yields February 1, the day the user saw the error.
    """
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def event_instant(text: Column) -> Column:
    """Parse a timestamp string, assuming UTC if it has no offset; null if invalid."""
    utc_suffix = (
        F.when(F.length(text) == 10, "T00:00:00Z")
        .when(text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-"), "")
        .otherwise("Z")
    )
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, utc_suffix).try_cast("timestamp")
    )


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, the precision of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_to_interval(timestamp: Column, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval`` since the Unix epoch (UTC)."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))
