"""Test the streaming jobs, using a new run per input batch to exercise checkpoint recovery."""

import os
import random
import time
from collections import Counter
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_arrow_table,
    timestamp_at,
    collect_unordered,
    by_key,
    make_report_document,
    collect_ordered,
    make_staged_report,
    make_staged_df,
    write_folder,
)
from tracelake import schemas
from tracelake.functions import fields
from tracelake.operators.incidents import daily_account_counts
from tracelake.operators.timelines import merge_spans, build_event_spans
from tracelake.operators.traces import deduplicate_reports
from tracelake.plans.landing import land_raw_files, resolve_raw_folder
from tracelake.sources.history import CommitLog
from tracelake.streaming import counts, entities, episodes, files
from tracelake.streaming.job import StreamJob


class StreamHarness:
    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.inbox = folder / "inbox"
        self.inbox.mkdir()

    def run(self, start_query, rows=(), schema=schemas.STAGED_REPORT_SCHEMA):
        if rows:
            file_name = f"{len(os.listdir(self.inbox))}.parquet"
            pq.write_table(make_arrow_table(rows, schema), self.inbox / file_name)
        self.job = StreamJob(self.spark, self.folder / "job", state_partitions=2)
        tables = start_query(self.job, self.job.watch_stage(self.inbox, schema))
        self.job.wait()
        return tables

    def crash(self, monkeypatch, start_query, rows, after_receipt: bool):
        """Run the job on ``rows`` and fail in the sink, before Spark commits the micro-batch."""
        original_record = CommitLog.record

        def failing_record(*args, **kwargs):
            if after_receipt:
                original_record(*args, **kwargs)
            raise RuntimeError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(CommitLog, "record", failing_record)
            self.run(start_query, rows)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.mark.parametrize("after_receipt", [False, True])
def test_replayed_batch_is_counted_once(feed, monkeypatch, after_receipt):
    feed.run(
        counts.count_ips, [make_staged_report(1, ip=None), make_staged_report(2, ip="")]
    )
    feed.crash(
        monkeypatch,
        counts.count_ips,
        [make_staged_report(3, timestamp_at(days=1), ip=None)],
        after_receipt,
    )
    table = feed.run(counts.count_ips, [make_staged_report(1, ip=None)])
    assert by_key(table.read()) == {
        None: (3, timestamp_at(days=1)),
        "": (1, timestamp_at()),
    }


def test_processing_time_trigger_updates_table_until_stopped(spark, feed):
    job = StreamJob(spark, feed.folder / "job", "100 milliseconds", state_partitions=2)
    table = counts.count_ips(job, job.watch_stage(feed.inbox))
    try:
        for n in (1, 2):
            make_staged_df(spark, [make_staged_report(n)]).write.parquet(
                str(feed.inbox), mode="append"
            )
            job.queries[0].processAllAvailable()
            assert collect_ordered(table.read().select("IpCount")) == [(n,)]
    finally:
        job.stop()
    job.wait()


def test_daily_counts_include_late_reports_and_drop_duplicates(feed):
    first_report = make_staged_report(1, account="A")
    feed.run(
        counts.count_account_days,
        [first_report, make_staged_report(2, on="?", account="A")],
    )
    feed.run(
        counts.count_account_days,
        [
            first_report,
            make_staged_report(3, timestamp_at(days=400), account="A"),
            make_staged_report(4),
        ],
    )
    tables = feed.run(
        counts.count_account_days,
        [first_report, make_staged_report(5, timestamp_at(days=400), account="A")],
    )
    assert collect_ordered(tables.table.read()) == [
        ("A", date(2024, 3, 1), 3, timestamp_at(days=400))
    ]
    assert collect_ordered(tables.set_aside.read()) == [(2, timestamp_at(), "?")]


def test_reports_are_partially_deduplicated_before_shuffle(feed):
    tables = feed.run(
        counts.count_account_days, [make_staged_report(1, account="A")] * 30_000
    )
    assert collect_ordered(tables.table.read().select("error_count")) == [(1,)]
    dedupe_operator = feed.job.queries[0].lastProgress["stateOperators"][-1]
    assert dedupe_operator["customMetrics"]["numDroppedDuplicateRows"] < 10


def test_error_windows_accept_boundary_event_times_and_keep_no_window_state(feed):
    early_report = make_staged_report(
        1, timestamp_at(hours=0), on=timestamp_at(hours=24)
    )
    batches = [
        [
            early_report,
            make_staged_report(2, timestamp_at(hours=0), on=timestamp_at(days=999)),
        ],
        [early_report],
        [
            make_staged_report(3, timestamp_at(hours=0), on=timestamp_at(hours=-24)),
            make_staged_report(
                4, timestamp_at(hours=0), on=timestamp_at(hours=-24.001)
            ),
        ],
        [make_staged_report(5, timestamp_at(days=30), on=timestamp_at(days=30))],
        [
            make_staged_report(
                6, timestamp_at(days=30), on=timestamp_at(days=30, minutes=14)
            )
        ],
    ]
    for rows in batches:
        tables = feed.run(counts.count_error_windows, rows)
    assert by_key(tables.table.read().select("window_start", "report_count")) == {
        timestamp_at(hours=hour, minutes=-offset): count
        for hour, count in ((24, 1), (-24, 1), (720, 2))
        for offset in (0, 15, 30, 45)
    }
    assert by_key(tables.set_aside.read()).keys() == {2, 4}
    state_operators = feed.job.queries[0].lastProgress["stateOperators"]
    assert [operator["operatorName"] for operator in state_operators] == ["dedupe"]


def test_out_of_order_stream_matches_batch_results(spark, feed, data_dir):
    def start_all(job, reports_df):
        start_fns = (
            counts.count_account_days,
            counts.count_error_windows,
            episodes.track_ip_bursts,
        )
        return [start_query(job, reports_df) for start_query in start_fns]

    rows = pq.read_table(f"{data_dir}/crash_reports.parquet").to_pylist()
    random.Random(0).shuffle(rows)
    for batch_index in range(3):
        daily_tables, window_tables, bursts_table = feed.run(
            start_all, rows[batch_index::3]
        )

    staged_df = make_staged_df(spark, rows)
    assert collect_unordered(
        daily_tables.table.read().drop("last_received")
    ) == collect_unordered(daily_account_counts(staged_df))
    columns = {"ip": fields.client_ip_or_null(), "at": fields.occurred_at()}
    events_df = deduplicate_reports(staged_df, **columns).dropna(subset="at")
    accepted_count = events_df.count() - len(
        set(collect_ordered(window_tables.set_aside.read()))
    )
    assert collect_ordered(
        window_tables.table.read().groupBy().sum("report_count")
    ) == [(4 * accepted_count,)]
    gap = timedelta(minutes=30)
    spans_df = build_event_spans(events_df.dropna(), "ip", "at", gap)
    assert collect_unordered(bursts_table.read()) == collect_unordered(
        merge_spans(spans_df, "ip", gap)
    )


def test_late_report_merges_two_bursts(feed, monkeypatch):
    def run_and_collect_bursts(rows=()):
        return collect_unordered(
            feed.run(episodes.track_ip_bursts, rows).read().drop("ip")
        )

    rows = [
        make_staged_report(n, on=timestamp_at(minutes=minute))
        for n, minute in enumerate([0, 60, 70, 100.001])
    ]
    last_burst = (timestamp_at(minutes=100.001), timestamp_at(minutes=100.001), 1)
    assert run_and_collect_bursts(rows) == Counter(
        [
            (timestamp_at(), timestamp_at(), 1),
            (timestamp_at(minutes=60), timestamp_at(minutes=70), 2),
            last_burst,
        ]
    )
    gap_filling_report = make_staged_report(
        8, timestamp_at(days=90), on=timestamp_at(minutes=30)
    )
    feed.crash(
        monkeypatch,
        episodes.track_ip_bursts,
        [rows[0], gap_filling_report],
        after_receipt=True,
    )
    in_burst_report = make_staged_report(
        9, timestamp_at(days=91), on=timestamp_at(minutes=5)
    )
    assert run_and_collect_bursts([in_burst_report]) == Counter(
        [(timestamp_at(), timestamp_at(minutes=70), 5), last_burst]
    )


def test_error_group_alerts_when_new_and_after_two_inactive_weeks(feed, monkeypatch):
    received_hour_by_id = {2: 0, 1: 0, 3: 336, 4: 673, 5: 1010, 6: 1011}
    rows = [
        make_staged_report(n, timestamp_at(hours=hour))
        for n, hour in received_hour_by_id.items()
    ]
    feed.run(episodes.alert_on_error_groups, rows[:3])
    feed.crash(
        monkeypatch, episodes.alert_on_error_groups, rows[3:5], after_receipt=False
    )
    alerts_table = feed.run(episodes.alert_on_error_groups, rows)
    assert by_key(
        alerts_table.read().select("report_id", "alert_type", "previous_received")
    ) == {
        1: ("new", None),
        4: ("returned", timestamp_at(hours=336)),
        5: ("returned", timestamp_at(hours=673)),
    }


def test_creature_upsert_ignores_stale_versions_and_malformed_files(feed):
    # The truncated document is synthetic.
    for rows in (
        [("a", 2, timestamp_at(), '{"id": 2, "moves": [{}, null]}')],
        [
            ("a", 1, timestamp_at(days=1), '{"id": 1, "weight": 5}'),
            ("a", 3, timestamp_at(days=2), '{"id": 3'),
        ],
    ):
        tables = feed.run(
            entities.upsert_creatures, rows, schemas.HARVESTED_FILE_SCHEMA
        )
    assert collect_ordered(tables.table.read()) == [
        ("a", 2, timestamp_at(), 2, None, 2, 2)
    ]
    assert collect_ordered(tables.set_aside.read()) == [
        ("a", 3, timestamp_at(days=2), "malformed")
    ]


def test_each_file_is_ingested_exactly_once(spark, tmp_path):
    source_dir = tmp_path / "watched é"
    # The invalid files are synthetic.
    for new_files in (
        {
            "1.json": make_report_document("a"),
            "2 [x]:.json": make_report_document("a"),
            "3.json": "[]",
            "4.json": "",
        },
        {
            "old.json": make_report_document("b"),
            "k=v/5.json": make_report_document(),
            "_6.json": make_report_document(),
            "7.txt": "{}",
        },
    ):
        write_folder(source_dir, new_files)
        if "old.json" in new_files:
            os.utime(source_dir / "old.json", (10**9, 10**9))
        job = StreamJob(spark, tmp_path / "job")
        tables = files.ingest_files(job, source_dir, files_per_batch=2)
        job.wait()
    assert by_key(tables.reports.read().select("path", "Request.IpAddress")) == {
        "1.json": "a",
        "2 [x]:.json": "a",
        "old.json": "b",
    }
    assert collect_ordered(tables.quarantine.read()) == [("3.json", "not_object")]
    assert len(os.listdir(tmp_path / "job" / "incoming_crashes")) == 3


def test_large_backlog_is_ingested_once_by_parallel_queries_in_bounded_batches(
    spark, tmp_path
):
    def run_ingestion():
        job = StreamJob(spark, tmp_path / "job")
        tables = files.ingest_files(job, source_dir, files_per_batch=4)
        job.wait()
        return len(job.queries), tables

    valid_files = {f"{n}.json": make_report_document(str(n)) for n in range(9)}
    source_dir = write_folder(tmp_path / "watched", valid_files | {"list.json": "[]"})
    assert run_ingestion()[0] == 3
    write_folder(tmp_path / "watched", {"late.json": make_report_document("late")})
    _, tables = run_ingestion()
    loaded_paths = [row.path for row in tables.reports.read().select("path").collect()]
    assert sorted(loaded_paths) == [*valid_files, "late.json"]
    assert collect_ordered(tables.quarantine.read()) == [("list.json", "not_object")]
    accepted_df, rejected_df = (
        spark.read.parquet(table.location).select("batch_id") for table in tables
    )
    assert (
        accepted_df.union(rejected_df)
        .groupBy("batch_id")
        .count()
        .filter("count > 4")
        .isEmpty()
    )


def test_running_job_ingests_files_from_new_landing_manifests(spark, lake, tmp_path):
    land_raw_files(
        lake, write_folder(tmp_path / "first", {"1.json": make_report_document()})
    )
    job = StreamJob(spark, tmp_path / "job", "1 second")
    tables = files.ingest_files(job, resolve_raw_folder(lake, landed_only=True))
    try:
        land_raw_files(
            lake, write_folder(tmp_path / "second", {"1.json": {}, "2.json": {}})
        )
        deadline = time.monotonic() + 90
        while tables.reports.read().count() < 2 and time.monotonic() < deadline:
            job.queries[-1].processAllAvailable()
        job.queries[-1].processAllAvailable()
    finally:
        job.stop()
    assert sorted(collect_ordered(tables.reports.read().select("path"))) == [
        ("1.json",),
        ("2.json",),
    ]
