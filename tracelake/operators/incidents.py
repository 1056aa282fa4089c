"""Extract incidents: reports with a valid date, attributed to an account and a database table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake import schemas
from tracelake.functions import fields, times
from tracelake.operators.traces import deduplicate_reports

# Minimal schema needed to extract the incident keys from a raw report.
INCIDENT_KEYS_SCHEMA = schemas.prune_schema(
    schemas.REPORT_SCHEMA, "OccurredOn", "Request.QueryString", "UserCustomData"
)


def extract_optional_keys(reports: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols``, followed by the raw ``occurred_on``, ``lac`` and ``table_name``."""
    return reports.select(
        *keep_cols,
        F.col("OccurredOn").alias("occurred_on"),
        fields.account().alias("lac"),
        fields.table_name().alias("table_name"),
    )


def incident_fields(reports: DataFrame, *keep_cols: str) -> DataFrame:
    """Extract the optional keys and add ``event_date``, which is null for invalid timestamps."""
    return extract_optional_keys(reports, *keep_cols).withColumn(
        "event_date", times.event_date(F.col("occurred_on"))
    )


def filter_account_incidents(incidents: DataFrame, account: str | None) -> DataFrame:
    """Filter :func:`incident_fields` rows by valid date and account; ``None`` matches null."""
    return incidents.filter(
        F.col("lac").eqNullSafe(account) & F.col("event_date").isNotNull()
    )


def unassigned_incidents(reports: DataFrame) -> DataFrame:
    """Return the staged incidents that have no account and so appear in no account's report."""
    incidents = filter_account_incidents(incident_fields(reports, "report_id"), None)
    return incidents.select("report_id", "event_date", "table_name").distinct()


def account_incidents(reports: DataFrame, with_table: bool = False) -> DataFrame:
    """Return deduplicated staged incidents with an account: ``(report_id, account, event_date)``."""
    columns = {"account": fields.account(), "event_date": fields.event_date()}
    if with_table:
        columns["table_name"] = fields.table_name()
    return deduplicate_reports(reports, **columns).filter(
        F.col("account").isNotNull() & F.col("event_date").isNotNull()
    )


def daily_account_counts(reports: DataFrame) -> DataFrame:
    """Return ``(account, event_date, error_count)``, omitting days without errors.

    Each account has at most one row per day regardless of its volume, so downstream window
    functions and exact percentiles per account are cheap.
    """
    return (
        account_incidents(reports)
        .groupBy("account", "event_date")
        .agg(F.count("*").alias("error_count"))
    )
