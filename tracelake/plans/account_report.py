"""Error counts per day and per table for one account, read directly from crash report files."""

from __future__ import annotations

import logging
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.columns import sum_where
from tracelake.functions.json_text import PARSED
from tracelake.operators.incidents import (
    INCIDENT_KEYS_SCHEMA,
    filter_account_incidents,
    incident_fields,
)
from tracelake.reports.accounts import daily_statistics
from tracelake.scratch import store_measured
from tracelake.sources.documents import validate_documents
from tracelake.sources.files import open_export

log = logging.getLogger(__name__)


class AccountReport:
    """Error report for ``account``, built from the top-level ``.json`` files in ``export``.

    The files are read once, when the first section is requested. Each task pre-aggregates them to
    counts by date and table plus the paths of rejected files, and all sections are derived from
    that aggregate. With ``account=None``, the report covers the files that have no account.
    """

    def __init__(self, spark: SparkSession, export: str, account: str | None):
        validated_df = validate_documents(
            open_export(spark, export, json_only=True), INCIDENT_KEYS_SCHEMA
        )
        reports = validated_df.select("path", "status", "document.*")
        self._files = incident_fields(reports, "path", "status")
        self._account = account

    def incidents(self) -> DataFrame:
        """Read ``(date, table_name)`` from each of the account's files that has a valid date."""
        return filter_account_incidents(self._files, self._account).select(
            F.col("event_date").alias("date"), "table_name"
        )

    def rejected(self) -> DataFrame:
        """Return ``(path, reason)`` for invalid files and this account's unparseable timestamps."""
        return self._tally.select("path", "reason").dropna()

    def counters(self) -> DataFrame:
        """Return one row with the counts of ``files`` (including rejects) and ``incidents``."""
        return self._tally.agg(
            F.coalesce(F.sum("files"), F.lit(0)).alias("files"),
            sum_where(F.isnotnull("date"), F.col("files")).alias("incidents"),
        )

    def daily_counts(self) -> DataFrame:
        """Return ``(date, error_count)``, omitting days without errors."""
        return self._errors_per("date")

    def newest_first(self) -> DataFrame:
        """Return the daily counts in descending date order, for display."""
        return self.daily_counts().orderBy(F.desc("date"))

    def trend(self) -> DataFrame:
        """Return the daily counts in ascending date order, for plotting."""
        return self.daily_counts().orderBy("date")

    def table_counts(self) -> DataFrame:
        """Return ``(table_name, error_count)`` sorted by name, excluding reports with no table."""
        return self._errors_per("table_name").orderBy("table_name")

    def date_range(self) -> DataFrame:
        """Return one row with ``first_date`` and ``last_date``, null if there are no incidents."""
        return self._tally.agg(
            F.min("date").alias("first_date"), F.max("date").alias("last_date")
        )

    def total(self) -> DataFrame:
        """Return one row with ``total_errors``."""
        return self.counters().select(F.col("incidents").alias("total_errors"))

    def statistics(self) -> DataFrame:
        """Summarize daily counts in one row: ``count``, ``mean``, ``std``, min, max, quartiles."""
        return self.daily_counts().agg(
            F.count("*").alias("count"),
            *(
                column.cast("double").alias(name)
                for name, column in daily_statistics().items()
            ),
        )

    def summary(self) -> DataFrame:
        """Return all sections as ``(section, item, figure)`` rows; only totals if no incidents."""
        error_count = F.col("error_count")
        null_value = F.lit(None)
        return reduce(
            DataFrame.unionByName,
            [
                _to_report_rows(
                    self.daily_counts(), ("day", F.col("date"), error_count)
                ),
                _to_report_rows(
                    self._errors_per("table_name"),
                    ("table", F.col("table_name"), error_count),
                ),
                _to_report_rows(
                    self.date_range().dropna(),
                    ("from", F.col("first_date"), null_value),
                    ("to", F.col("last_date"), null_value),
                ),
                _unpivot_to_report_rows("total", self.counters()),
                _unpivot_to_report_rows(
                    "stat", self.statistics().filter(F.col("count") > 0)
                ),
            ],
        )

    def _errors_per(self, key_col: str) -> DataFrame:
        return (
            self._tally.dropna(subset=key_col)
            .groupBy(key_col)
            .agg(F.sum("files").alias("error_count"))
        )

    @cached_property
    def _tally(self) -> DataFrame:
        """File counts by date and table for incidents, and by path and reason for rejects."""
        matches_account = F.col("lac").eqNullSafe(self._account)
        has_date = F.isnotnull("event_date")
        reason = F.when(F.col("status") != PARSED, F.col("status")).when(
            matches_account & ~has_date & (F.col("occurred_on") != ""), "bad_time"
        )
        counts_df = self._files.groupBy(
            F.when(matches_account, F.col("event_date")).alias("date"),
            F.when(matches_account & has_date, F.col("table_name")).alias("table_name"),
            F.when(reason.isNotNull(), F.col("path")).alias("path"),
            reason.alias("reason"),
        ).agg(F.count("*").alias("files"))
        stored_df, metrics = store_measured(counts_df, rejected=F.count("reason"))
        if metrics["rejected"]:
            log.info(
                "skipped %d files; the rejected section names them", metrics["rejected"]
            )
        return stored_df


def _to_report_rows(df: DataFrame, *row_specs: tuple[str, Column, Column]) -> DataFrame:
    return df.select(
        F.inline(
            F.array(
                *(
                    F.struct(
                        F.lit(section).alias("section"),
                        item.cast("string").alias("item"),
                        value.cast("double").alias("figure"),
                    )
                    for section, item, value in row_specs
                )
            )
        )
    )


def _unpivot_to_report_rows(section: str, df: DataFrame) -> DataFrame:
    return _to_report_rows(
        df, *((section, F.lit(name), F.col(name)) for name in df.columns)
    )
