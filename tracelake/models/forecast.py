"""Daily error forecasts per account."""

from __future__ import annotations

from datetime import date, timedelta
from statistics import fmean, median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.columns import sum_where
from tracelake.operators.incidents import daily_account_counts
from tracelake.scratch import materialize

# Fraction of the global weekly seasonality that is applied to each account.
_SEASONALITY_WEIGHT = 0.75


def forecast_daily_errors(
    reports: DataFrame, start: date, days: int = 14, history_weeks: int = 11
) -> DataFrame:
    """Return ``predicted_count`` and ``actual_count`` per account and day, beginning at ``start``.

    The forecast is the account's daily mean over the ``history_weeks`` before ``start``, times a
    weekday factor. Most accounts have too few errors to estimate their own weekly seasonality, so
    the factors are pooled across accounts. Accounts first seen on or after ``start`` are excluded.
    """
    daily_counts = materialize(daily_account_counts(reports))
    event_date = F.col("event_date")
    history_dates = [
        start - timedelta(days=lag) for lag in range(1, 7 * history_weeks + 1)
    ]
    in_history = event_date.between(history_dates[-1], history_dates[0])

    totals = dict(
        daily_counts.filter(in_history)
        .groupBy(event_date)
        .agg(F.sum("error_count"))
        .collect()
    )
    factor = F.lit(
        _compute_weekday_factors({d: totals.get(d, 0) for d in history_dates})
    )[F.weekday(event_date)]
    horizon = F.sequence(F.lit(0), F.lit(days - 1))
    return (
        daily_counts.filter(event_date < start)
        .groupBy("account")
        .agg(sum_where(in_history, F.col("error_count")).alias("recent"))
        .withColumn("ahead", F.explode(horizon))
        .withColumn("event_date", F.date_add(F.lit(start), F.col("ahead")))
        .join(
            daily_counts.filter(event_date >= start), ["account", "event_date"], "left"
        )
        .select(
            "account",
            event_date,
            F.coalesce("error_count", F.lit(0)).alias("actual_count"),
            (F.col("recent") / len(history_dates) * factor).alias("predicted_count"),
        )
    )


def _compute_weekday_factors(totals: dict[date, int]) -> list[float]:
    """Return Monday-to-Sunday factors with mean 1, using medians for robustness to outages."""
    medians = [
        median(n for d, n in totals.items() if d.weekday() == w) for w in range(7)
    ]
    if not any(medians):
        return [1.0] * 7
    return [1 + _SEASONALITY_WEIGHT * (level / fmean(medians) - 1) for level in medians]
