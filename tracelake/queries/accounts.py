"""Single-account queries over the export, and all-account queries over the staged reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tracelake.models import forecast
from tracelake.operators import incidents
from tracelake.plans.account_report import AccountReport
from tracelake.reports import accounts
from tracelake.sources.datasets import export_location, read_staged_reports

# The account ID used by the single-account queries.
ACCOUNT = "5D0E7B42-9C1A-4F63-B8E5-27A4C6D90F13"
FORECAST_START = date(2024, 4, 1)


def account_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full account report: daily and table counts, date range, totals and statistics."""
    return _build_account_report(spark, data_dir).summary()


def filter_account_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and table of each of the account's incidents."""
    return _build_account_report(spark, data_dir).incidents()


def daily_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's daily error counts."""
    return _build_account_report(spark, data_dir).daily_counts()


def daily_report_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's daily error counts, newest first."""
    return _build_account_report(spark, data_dir).newest_first()


def daily_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's daily error counts, oldest first, for plotting."""
    return _build_account_report(spark, data_dir).trend()


def table_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's error counts per database table, sorted by table name."""
    return _build_account_report(spark, data_dir).table_counts()


def incident_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates of the account's first and last incidents."""
    return _build_account_report(spark, data_dir).date_range()


def total_error_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's total incident count."""
    return _build_account_report(spark, data_dir).total()


def describe_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the account's daily error counts."""
    return _build_account_report(spark, data_dir).statistics()


def scan_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of files scanned and incidents found by the account report."""
    return _build_account_report(spark, data_dir).counters()


def account_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that the account report rejected, with the reason for each."""
    return _build_account_report(spark, data_dir).rejected()


def extract_optional_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each staged row's timestamp, account and table; a missing key or map yields null."""
    return incidents.extract_optional_keys(
        read_staged_reports(spark, data_dir), "report_id"
    )


def parse_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's timestamp and its event date in the timestamp's own UTC offset."""
    incidents_df = incidents.incident_fields(
        read_staged_reports(spark, data_dir), "report_id"
    )
    return incidents_df.select("report_id", "occurred_on", "event_date")


def unassigned_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents that do not appear in any account's report."""
    return incidents.unassigned_incidents(read_staged_reports(spark, data_dir))


def all_accounts_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, total error count and daily statistics for each account."""
    return accounts.all_accounts_summary(read_staged_reports(spark, data_dir))


def all_accounts_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error counts per account and database table."""
    return accounts.all_accounts_table_counts(read_staged_reports(spark, data_dir))


def account_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's daily error counts with a weekly average and a running total."""
    return accounts.account_daily_trend(read_staged_reports(spark, data_dir))


def account_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which an account's error count spikes above its recent baseline."""
    return accounts.account_error_spikes(read_staged_reports(spark, data_dir))


def account_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each account's daily error counts."""
    return accounts.account_trend_lines(read_staged_reports(spark, data_dir))


def forecast_daily_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a two-week forecast for each account alongside the actual error counts."""
    return forecast.forecast_daily_errors(
        read_staged_reports(spark, data_dir), FORECAST_START
    )


def _build_account_report(spark: SparkSession, data_dir: str) -> AccountReport:
    return AccountReport(spark, export_location(data_dir), ACCOUNT)
