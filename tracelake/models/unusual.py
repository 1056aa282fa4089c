"""Anomaly scores for client IPs, relative to other IPs with a similar report volume."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions import fields, text
from tracelake.functions.times import floor_to_interval
from tracelake.operators.traces import deduplicate_reports
from tracelake.scratch import store

# Small samples have higher variance, so IPs with 1-3, 4-15 and 16+ reports are compared separately.
_BAND_LOWER_BOUNDS = (4, 16)
# The variety metric saturates at about this many equally frequent values.
_MAX_DISTINCT_VALUES = 50
# Standard deviation floor, so tiny differences do not get large z-scores in a low-variance band.
_MIN_SPREAD = 0.25


def unusual_ip_scores(reports: DataFrame) -> DataFrame:
    """Return per-feature anomaly scores, an overall ``score`` and the ``main_reason`` for each IP.

    The features are hour of day, pace (minute bucket), route, user agent and error class. An IP is
    anomalous in a feature if its values are rare among other IPs (``rarity``) or their diversity is
    atypical (``variety``): a crawler has too many hours and routes, a retry loop too few minutes.
    Diversity is based on the probability that two reports share a value (Simpson's index), so
    volume alone does not raise the score. Both metrics are converted to z-scores. ``score`` is the
    L2 norm of each feature score's excess over 1, so it is near zero for a typical IP.
    """
    feature_cols = _feature_columns()
    feature_structs = (
        F.struct(
            F.lit(name).alias("aspect"), F.coalesce(name, F.lit("")).alias("value")
        )
        for name in feature_cols
    )
    value_counts = store(
        deduplicate_reports(reports, ip=fields.client_ip_or_null(), **feature_cols)
        .dropna(subset="ip")
        .select("ip", F.inline(F.array(*feature_structs)))
        .groupBy("ip", "aspect", "value")
        .count()
    )
    # Count distinct IPs rather than reports, so that a busy gateway does not skew the baseline.
    ips_per_value = store(
        value_counts.groupBy("aspect", "value").agg(F.count("*").alias("addresses"))
    )

    n, total = F.col("count"), F.sum("count")
    simpson_index = F.coalesce(
        F.try_divide(F.sum(n * (n - 1.0)), total * (total - 1.0)), F.lit(1.0)
    )
    ip_metrics = store(
        value_counts.join(ips_per_value, ["aspect", "value"])
        .groupBy("ip", "aspect")
        .agg(
            total.alias("report_count"),
            (-F.sum(n * F.log("addresses")) / total).alias("rarity"),
            (-F.log(simpson_index + 1 / _MAX_DISTINCT_VALUES)).alias("variety"),
        )
        .withColumn(
            "band",
            sum(
                (F.col("report_count") >= bound).cast("int")
                for bound in _BAND_LOWER_BOUNDS
            ),
        )
    )
    baselines = ip_metrics.groupBy("aspect", "band").agg(
        *(
            F.struct(
                F.avg(metric).alias("mean"),
                F.greatest(F.stddev_pop(metric), F.lit(_MIN_SPREAD)).alias("spread"),
            ).alias(f"usual_{metric}")
            for metric in ("rarity", "variety")
        )
    )
    deviation = F.greatest(_z_score("rarity"), F.abs(_z_score("variety")))
    excess = F.greatest(F.col("deviation") - 1, F.lit(0))
    return (
        ip_metrics.join(
            F.broadcast(baselines), ["aspect", "band"]
        )  # One row per feature and band
        .withColumn("deviation", F.bround(deviation, 6))
        .groupBy("ip", "report_count")
        .agg(
            *(
                F.max(F.when(F.col("aspect") == name, F.col("deviation"))).alias(
                    f"{name}_score"
                )
                for name in feature_cols
            ),
            F.bround(F.sqrt(F.sum(excess**2)), 6).alias("score"),
            F.max(F.struct("deviation", "aspect"))["aspect"].alias("main_reason"),
        )
    )


def _feature_columns() -> dict[str, Column]:
    minute_bucket = F.unix_seconds(
        floor_to_interval(fields.occurred_at(), timedelta(minutes=1))
    )
    return {
        "hours": F.floor(F.pmod(minute_bucket, F.lit(86400)) / 3600).cast("string"),
        "pace": minute_bucket.cast("string"),
        "routes": text.route(F.col("Request.Url")),
        "agents": fields.header("User-Agent"),
        "errors": fields.error_class(),
    }


def _z_score(metric: str) -> Column:
    return (F.col(metric) - F.col(f"usual_{metric}.mean")) / F.col(
        f"usual_{metric}.spread"
    )
