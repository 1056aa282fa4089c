"""Burst detection and alerting based on the time gaps between reports with the same key.

A stateful function would send all reports for a hot key through one task. Instead, these jobs
pre-aggregate each batch to one row per key and time bucket, and store their state in a table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions import fields
from tracelake.functions.times import to_micros, micros_between, floor_to_interval
from tracelake.operators.timelines import merge_spans, build_event_spans
from tracelake.sources.upserts import BatchTable, UpsertTable
from tracelake.streaming.counts import deduplicate_report_stream
from tracelake.streaming.job import StreamJob, batch_name, cached

# Including burst_end in the key lets the filter for recent bursts be pushed down to the file scan.
_BURST_KEY = ["ip", "burst_start", "burst_end"]


def track_ip_bursts(
    job: StreamJob, reports: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> UpsertTable:
    """Sessionize each IP's reports into bursts, with consecutive reports at most ``gap`` apart.

    A late report may extend an existing burst or merge two. The result replaces the original rows.
    """
    schema = "ip string, burst_start timestamp, burst_end timestamp, report_count long"
    bursts = job.upsert_table("ip_bursts", schema, _BURST_KEY)

    def merge_bursts(batch: DataFrame, batch_id: int) -> None:
        with cached(build_event_spans(batch, "ip", "at", gap)) as spans:
            min_start_micros = spans.agg(F.min(F.unix_micros("start"))).first()[0]
            if min_start_micros is None:
                return
            in_range = F.col("burst_end") >= F.timestamp_micros(
                F.lit(min_start_micros - to_micros(gap))
            )
            existing = bursts.read(matching=spans).filter(in_range)
            merged = merge_spans(spans.union(existing), "ip", gap).toDF(
                *existing.columns
            )
            is_deleted = F.col("report_count").isNull()
            bursts.upsert(
                _diff_bursts(existing, merged), batch_name(batch_id), removed=is_deleted
            )

    columns = {"ip": fields.client_ip_or_null(), "at": fields.occurred_at()}
    valid_reports = reports.filter(
        columns["ip"].isNotNull() & columns["at"].isNotNull()
    )
    job.start(
        "ip_bursts", deduplicate_report_stream(valid_reports, **columns), merge_bursts
    )
    return bursts


def _diff_bursts(existing: DataFrame, merged: DataFrame) -> DataFrame:
    """Return new and updated bursts, plus deleted bursts with a null ``report_count``."""
    return (
        existing.withColumnRenamed("report_count", "old_count")
        .unionByName(merged, allowMissingColumns=True)
        .groupBy(*_BURST_KEY)
        .agg(*(F.max(name).alias(name) for name in ("report_count", "old_count")))
        .filter(~F.col("report_count").eqNullSafe(F.col("old_count")))
    )


def alert_on_error_groups(
    job: StreamJob, reports: DataFrame, quiet_period: timedelta = timedelta(weeks=2)
) -> BatchTable:
    """Emit an alert when an error group is ``new`` or has ``returned`` after ``quiet_period``.

    The stream must be ordered by arrival time. A duplicate report is never later than its group's
    latest arrival, so it triggers no alert and no deduplication state is needed.
    """
    alerts = job.batch_table(
        "error_group_alerts",
        "report_id long, error_group string, alert_type string, received_at timestamp, "
        "previous_received timestamp",
    )
    last_seen = job.upsert_table(
        "error_groups_last_seen",
        "error_group string, last_received timestamp",
        ["error_group"],
    )

    def emit_alerts(batch: DataFrame, batch_id: int) -> None:
        if last_seen.history.has_source(batch_name(batch_id)):
            return
        # Only the first report in a bucket can follow a gap longer than the bucket width.
        bucket = floor_to_interval(F.col("received_at"), quiet_period).alias("slot")
        buckets = batch.groupBy("error_group", bucket).agg(
            F.min(F.struct("received_at", "report_id")).alias("first"),
            F.max("received_at").alias("last"),
        )
        with cached(buckets.join(last_seen.read(), "error_group", "left")) as buckets:
            # Update the state last, so a batch that fails between writes replays the same alerts.
            alerts.write(_detect_alerts(buckets, quiet_period), batch_id)
            latest = F.max(F.greatest("last", "last_received")).alias("last_received")
            last_seen.upsert(
                buckets.groupBy("error_group").agg(latest), batch_name(batch_id)
            )

    arrivals = reports.select(
        "report_id", "received_at", fields.error_group_key().alias("error_group")
    )
    job.start("error_group_alerts", arrivals, emit_alerts)
    return alerts


def _detect_alerts(buckets: DataFrame, quiet_period: timedelta) -> DataFrame:
    previous_bucket_max = F.lag("last").over(
        Window.partitionBy("error_group").orderBy("slot")
    )
    previous_received = F.greatest(previous_bucket_max, "last_received").alias(
        "previous_received"
    )
    gap = micros_between(F.col("previous_received"), F.col("received_at"))
    alert_type = F.when(gap.isNull(), "new").when(
        gap > to_micros(quiet_period), "returned"
    )
    return (
        buckets.select("error_group", "first.*", previous_received)
        .withColumn("alert_type", alert_type)
        .dropna(subset="alert_type")
    )
