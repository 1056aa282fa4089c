"""Crash report field accessors. Each returns null if the field or its parent is missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracelake.functions import times
from tracelake.functions.columns import null_if_empty


def ip() -> Column:
    """Return the raw client IP address, which may be empty, padded or invalid."""
    return F.col("Request.IpAddress")


def client_ip_or_null() -> Column:
    """Return the client IP address, or null if it is empty."""
    return null_if_empty(ip())


def user_id_or_null() -> Column:
    """Return the user ID, or null if it is empty."""
    return null_if_empty(F.col("User.Identifier"))


def account() -> Column:
    """Return the account code, which the shop application passes in the query string."""
    return F.col("Request.QueryString")["lac"]


def table_name() -> Column:
    """Return the name of the database table involved in the error."""
    return F.col("UserCustomData")["tableName"]


def header(name: str) -> Column:
    """Look up a request header by its case-sensitive name."""
    return F.col("Request.Headers")[name]


def event_date() -> Column:
    """Return the date of the error in the sender's local time."""
    return times.event_date(F.col("OccurredOn"))


def occurred_at() -> Column:
    """Return the timestamp of the error."""
    return times.event_instant(F.col("OccurredOn"))


def error_class() -> Column:
    """Return the class name of the outermost error."""
    return F.col("Error.ClassName")


def stack_frame_field(field_name: str) -> Column:
    """Return one field from every stack frame, starting with the throwing frame.

    Nested column pruning lets Parquet scans read only the requested fields.
    """
    return F.col(f"Error.StackTrace.{field_name}")


def qualified_method_name(class_name: Column, method_name: Column) -> Column:
    """Format a frame's method as ``Class::method``, treating null parts as empty strings."""
    return _concat_with_separator("::", class_name, method_name)


def error_group_key() -> Column:
    """Build the error grouping key from the error class and the throwing method."""
    return _concat_with_separator(
        "|",
        error_class(),
        F.get(stack_frame_field("ClassName"), 0),
        F.get(stack_frame_field("MethodName"), 0),
    )


def _concat_with_separator(separator: str, *parts: Column) -> Column:
    first, *rest = (F.coalesce(part, F.lit("")) for part in parts)
    return F.concat(first, *(col for part in rest for col in (F.lit(separator), part)))
