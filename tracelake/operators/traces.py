"""Projection, deduplication and flattening of crash reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.columns import quoted

IP_ATTRIBUTE = "Request.IpAddress"
IP_COLUMN = "RequestIpAddress"


def project_attribute(
    reports: DataFrame,
    attribute: str = IP_ATTRIBUTE,
    alias: str = IP_COLUMN,
    *keep_cols: str,
) -> DataFrame:
    """Select ``keep_cols``, followed by the value at a dotted path through structs and maps."""
    return reports.select(*keep_cols, F.col(attribute).alias(alias))


def project_columns(documents: DataFrame, *keys: str) -> DataFrame:
    """Select top-level keys with their nested values intact. Dots in a key are taken literally."""
    return documents.select(*map(quoted, keys))


def deduplicate_reports(reports: DataFrame, **columns: Column) -> DataFrame:
    """Return one row per ``report_id`` with the given columns, even if it was staged repeatedly.

    Duplicates are identical in every column, so only the projected columns are compared and
    shuffled, and each task deduplicates locally before the shuffle.
    """
    return reports.select(
        "report_id", *(c.alias(name) for name, c in columns.items())
    ).distinct()


def count_reports(reports: DataFrame, **columns: Column) -> DataFrame:
    """Count the distinct ``reports`` for each combination of the given columns.

    Crashes repeat, so processing each distinct stack trace once, weighted by its count, saves most
    of the work.
    """
    group_cols = (column.alias(name) for name, column in columns.items())
    return reports.groupBy(*group_cols).agg(
        F.count_distinct("report_id").alias("reports")
    )


def flatten_error_traces(reports: DataFrame) -> DataFrame:
    """Build the wide trace table, one row per stack frame. Reports without frames are dropped."""
    return reports.select(
        *(
            F.col(f"Error.{f}").alias(f"Error{f}")
            for f in ("Message", "ClassName", "FileName")
        ),
        F.explode("Error.StackTrace").alias("StackTrace"),
        "MachineName",
        *(
            F.col(f"Request.{f}").alias(f"Request{f}")
            for f in ("HostName", "Url", "HttpMethod", "IpAddress")
        ),
        *(F.col(f"Request.{f}").alias(f) for f in ("QueryString", "Headers", "Data")),
    )


def explode_stack_frames(reports: DataFrame) -> DataFrame:
    """Return one row per frame of the outer error, with its report ID and 1-based position."""
    frames = reports.select(
        "report_id", F.posexplode("Error.StackTrace").alias("at", "frame")
    )
    return frames.select(
        "report_id",
        (F.col("at") + 1).alias("frame_no"),
        F.col("frame.LineNumber").alias("line_number"),
        F.col("frame.ClassName").alias("class_name"),
        F.col("frame.FileName").alias("file_name"),
        F.col("frame.MethodName").alias("method_name"),
    )
