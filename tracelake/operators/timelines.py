"""Peak event rates and burst detection per key.

Keys can be heavily skewed, so events are pre-aggregated into short time buckets. A window over a
whole key then processes one row per bucket, regardless of how many events the key has.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions.times import to_micros, micros_between, floor_to_interval

_RATE_BUCKET_SIZES = (timedelta(seconds=10), timedelta(days=1))


def compute_peak_rates(
    events: DataFrame, key_col: str, time_col: str, period: timedelta
) -> DataFrame:
    """Compute each key's total ``events``, ``peak`` count in one period and earliest ``peak_at``.

    The sliding window ending at ``t`` is ``(t - period, t]``. Each event contributes +1 at its
    timestamp and -1 one period later, so the running sum of these deltas is the sliding count. A
    time bucket is summarized by its net delta (``step``) and its maximum running sum. Buckets are
    rolled up from timestamps to 10-second intervals, then days, then the key's whole timeline.
    """
    expires_at = F.timestamp_micros(F.unix_micros(time_col) + to_micros(period))
    buckets_df = (
        events.select(
            key_col,
            F.inline(
                F.array(
                    F.struct(F.col(time_col).alias("start"), F.lit(1).alias("step")),
                    F.struct(expires_at.alias("start"), F.lit(-1).alias("step")),
                )
            ),
        )
        .groupBy(key_col, "start")
        .agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("events"))
        .withColumns({"peak": F.col("step"), "peak_at": F.col("start")})
    )
    for parent_bucket in (
        *(floor_to_interval(F.col("start"), size) for size in _RATE_BUCKET_SIZES),
        F.lit(None),
    ):
        window = Window.partitionBy(key_col, "longer").orderBy("start")
        peak_in_parent = F.sum("step").over(window) - F.col("step") + F.col("peak")
        buckets_df = (
            buckets_df.withColumn("longer", parent_bucket)
            .withColumn("level", peak_in_parent)
            .groupBy(key_col, "longer")
            .agg(
                F.sum("events").alias("events"),
                F.sum("step").alias("step"),
                F.max("level").alias("peak"),
                F.min(F.struct(-F.col("level"), "peak_at"))["peak_at"].alias("peak_at"),
            )
            .withColumnRenamed("longer", "start")
        )
    return buckets_df.select(key_col, "events", "peak", "peak_at")


def build_event_spans(
    events: DataFrame, key_col: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate events into ``(key_col, start, end, events)`` spans with no gap above ``gap``."""
    return (
        events.groupBy(key_col, floor_to_interval(F.col(time_col), gap).alias("slot"))
        .agg(
            F.min(time_col).alias("start"),
            F.max(time_col).alias("end"),
            F.count("*").alias("events"),
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame, key_col: str, gap: timedelta) -> DataFrame:
    """Merge each key's spans, which may overlap, into bursts that are more than ``gap`` apart."""
    window = Window.partitionBy(key_col).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn(
            "opens", micros_between(prev_max_end, F.col("start")) > to_micros(gap)
        )
        .withColumn("burst_no", F.count_if("opens").over(window))
        .groupBy(key_col, "burst_no")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("events").alias("events"),
        )
        .drop("burst_no")
    )
