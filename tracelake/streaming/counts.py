"""Streaming counts over staged reports.

Counts are partially aggregated in each task before the shuffle, and only the rows that a batch
changes are upserted. No job uses a watermark, so late and out-of-order reports are never dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import timedelta
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions import fields
from tracelake.functions.times import to_micros, micros_between
from tracelake.operators.traces import IP_COLUMN
from tracelake.sources.upserts import BatchTable, UpsertTable
from tracelake.streaming.job import StreamJob, batch_name, cached


class StreamOutput(NamedTuple):
    """A streaming job's output table and its table of quarantined input."""

    table: UpsertTable
    set_aside: BatchTable


def deduplicate_report_stream(reports: DataFrame, **columns: Column) -> DataFrame:
    """Deduplicate a stream by ``report_id``, selecting the id, ``received_at`` and ``columns``.

    Every id is retained in the state store, which is partitioned and disk-backed.
    """

    # Streaming dropDuplicates has no map-side step, so all copies of a heavily duplicated report
    # would be shuffled to one task. Deduplicate each Arrow batch first to limit the skew.
    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["report_id"].to_numpy(), return_index=True)[1]
            )

    df = reports.select(
        "report_id", "received_at", *(c.alias(n) for n, c in columns.items())
    )
    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(["report_id"])


def count_ips(job: StreamJob, reports: DataFrame) -> UpsertTable:
    """Maintain the row count and latest arrival time per client IP, including all late rows."""
    counts = reports.groupBy(fields.ip().alias(IP_COLUMN)).agg(
        F.count("*").alias("IpCount"), F.max("received_at").alias("last_received")
    )
    return job.upsert("ip_counts", counts, [IP_COLUMN])


def count_account_days(job: StreamJob, reports: DataFrame) -> StreamOutput:
    """Maintain error counts per account and event date.

    A late report updates its event date's count, however old that date is. Reports without a valid
    event time are quarantined.
    """
    keys = {"account": fields.account(), "event_date": fields.event_date()}
    valid_reports = reports.filter(
        keys["account"].isNotNull() & keys["event_date"].isNotNull()
    )
    counts = (
        deduplicate_report_stream(valid_reports, **keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("error_count"),
            F.max("received_at").alias("last_received"),
        )
    )
    report_times = reports.select("report_id", "received_at", "OccurredOn")
    undated_reports = report_times.filter(keys["event_date"].isNull())
    return StreamOutput(
        job.upsert("account_days", counts, list(keys)),
        job.append("account_days_undated", undated_reports),
    )


def count_error_windows(
    job: StreamJob,
    reports: DataFrame,
    length: timedelta = timedelta(hours=1),
    slide: timedelta = timedelta(minutes=15),
    tolerance: timedelta = timedelta(hours=24),
) -> StreamOutput:
    """Maintain report counts per error class in sliding event-time windows.

    A report received more than ``tolerance`` before or after its event time is quarantined. That
    rule depends only on the report, so the result is independent of arrival order and batch
    boundaries. Window counts are stored in the table rather than in streaming state, and each batch
    reads back only the windows that it updates.
    """
    keys = ["window_start", "window_end", "error_class"]
    table = job.upsert_table(
        "error_windows",
        "window_start timestamp, window_end timestamp, error_class string, report_count long",
        keys,
    )

    def upsert_window_counts(batch: DataFrame, batch_id: int) -> None:
        window = F.window(
            "occurred_at", _format_interval(length), _format_interval(slide)
        )
        counts = batch.groupBy(window, "error_class").count()
        with cached(
            counts.select("window.*", "error_class", "count").toDF(*keys, "added")
        ) as new:
            min_start_micros = new.agg(F.min(F.unix_micros("window_start"))).first()[0]
            if min_start_micros is None:
                return
            in_range = F.col("window_start") >= F.timestamp_micros(
                F.lit(min_start_micros)
            )
            combined = new.union(table.read(matching=new).filter(in_range))
            totals = combined.groupBy(*keys).agg(F.sum("added").alias("report_count"))
            table.upsert(totals, batch_name(batch_id))

    columns = {"occurred_at": fields.occurred_at(), "error_class": fields.error_class()}
    delay = micros_between(columns["occurred_at"], F.col("received_at"))
    on_time = F.abs(delay) <= to_micros(tolerance)
    job.start(
        "error_windows",
        deduplicate_report_stream(reports.filter(on_time), **columns),
        upsert_window_counts,
    )
    quarantined = reports.filter(~on_time).withColumns(columns)
    quarantined = quarantined.select("report_id", "received_at", *columns)
    return StreamOutput(table, job.append("error_windows_untimely", quarantined))


def _format_interval(duration: timedelta) -> str:
    return f"{to_micros(duration)} microseconds"
