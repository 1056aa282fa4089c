"""Error metrics by account, day and database table, computed across all accounts.

Every report reads full staged crash reports, deduplicates them, and excludes those without a date
or account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tracelake.functions.columns import most_frequent
from tracelake.operators.incidents import account_incidents, daily_account_counts

_EPSILON = 1e-9


def daily_statistics() -> dict[str, Column]:
    """Return summary aggregates for ``error_count`` (sample stddev, interpolated quartiles)."""
    quartiles = F.percentile("error_count", [0.25, 0.5, 0.75])
    return {
        "mean": F.avg("error_count"),
        "std": F.stddev_samp("error_count"),
        "min": F.min("error_count"),
        "p25": quartiles[0],
        "p50": quartiles[1],
        "p75": quartiles[2],
        "max": F.max("error_count"),
    }


def all_accounts_summary(reports: DataFrame) -> DataFrame:
    """Return each account's date range, total errors, and statistics over days with errors."""
    return (
        daily_account_counts(reports)
        .groupBy("account")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.sum("error_count").alias("total_errors"),
            F.count("*").alias("active_days"),
            *(
                column.alias(f"daily_{name}")
                for name, column in daily_statistics().items()
            ),
        )
    )


def all_accounts_table_counts(reports: DataFrame) -> DataFrame:
    """Count errors per account and table, with each table's share of the account's total."""
    # Each window partition has only one row per table.
    account_total = F.sum("error_count").over(Window.partitionBy("account"))
    return (
        account_incidents(reports, with_table=True)
        .groupBy("account", "table_name")
        .agg(F.count("*").alias("error_count"))
        .withColumn("error_share", F.col("error_count") / account_total)
        .filter(F.col("table_name").isNotNull())
    )


def account_daily_trend(reports: DataFrame) -> DataFrame:
    """Return daily errors per account with a 7-calendar-day moving average and running total."""
    error_sum = F.sum("error_count")
    return daily_account_counts(reports).withColumns(
        {
            "week_mean": error_sum.over(_account_day_window(-6, 0)) / 7,
            "running_total": error_sum.over(
                _account_day_window(Window.unboundedPreceding, 0)
            ),
        }
    )


def account_error_spikes(
    reports: DataFrame, lookback_days: int = 14, factor: int = 3, min_errors: int = 5
) -> DataFrame:
    """Find days with at least ``factor`` times the account's daily mean over ``lookback_days``."""
    prior_count = F.coalesce(
        F.sum("error_count").over(_account_day_window(-lookback_days, -1)), F.lit(0)
    )
    error_count = F.col("error_count")
    return (
        account_incidents(reports, with_table=True)
        .groupBy("account", "event_date", "table_name")
        .count()
        .groupBy("account", "event_date")
        .agg(
            F.sum("count").alias("error_count"),
            most_frequent(F.col("table_name"), F.col("count")).alias("top_table"),
        )
        .select(
            "account",
            "event_date",
            error_count,
            prior_count.alias("prior_count"),
            "top_table",
        )
        .filter(
            (error_count >= min_errors)
            & (lookback_days * error_count >= factor * F.col("prior_count"))
        )
    )


def account_trend_lines(reports: DataFrame) -> DataFrame:
    """Fit a least-squares line to each account's daily errors, treating missing days as zero.

    Days are evenly spaced, so the fit has a closed form based on two integer sums. Days without
    errors contribute to neither sum, so no rows need to be generated for them.
    """
    sums = (
        account_incidents(reports)
        .groupBy("account")
        .agg(
            F.min("event_date").alias("first_date"),
            (F.datediff(F.max("event_date"), F.min("event_date")) + 1)
            .cast("long")
            .alias("span_days"),
            F.count("*").alias("errors"),
            F.sum(F.unix_date("event_date")).alias("day_sum"),
        )
    )
    n, sum_y = F.col("span_days"), F.col("errors")
    sum_xy = F.col("day_sum") - F.unix_date("first_date") * sum_y
    coefficients = {
        "slope": 6.0 * (2 * sum_xy - (n - 1) * sum_y) / (n * n - 1) / n,
        "intercept": 2.0 * ((2 * n - 1) * sum_y - 3 * sum_xy) / (n * (n + 1)),
    }
    return sums.filter(n > 1).select(
        "account",
        "first_date",
        "span_days",
        *(
            F.when(F.abs(v) < _EPSILON, 0.0).otherwise(v).alias(name)
            for name, v in coefficients.items()
        ),
    )


def _account_day_window(start: int, end: int) -> WindowSpec:
    """Build a per-account range window with ``start`` and ``end`` as calendar-day offsets."""
    window = Window.partitionBy("account").orderBy(F.unix_date("event_date"))
    return window.rangeBetween(start, end)
