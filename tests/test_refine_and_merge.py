from collections import Counter
from datetime import date

from tests.builders import (
    timestamp_at,
    collect_unordered,
    by_key,
    make_report_document,
    to_local_path,
    collect_ordered,
    make_staged_report,
    make_staged_df,
    write_folder,
)
from tracelake.plans.merges import DailyAccountSummary, IpSummary
from tracelake.plans.refine import raw_to_gold, refine_stage
from tracelake.sources.lake import BRONZE, GOLD, SILVER


def test_refine_deduplicates_reports_and_quarantines_full_invalid_rows(spark, lake):
    rows = [
        make_staged_report(1),
        make_staged_report(2, on="soon", Error=None, MachineName="m"),
        make_staged_report(3, Error=None),
    ]
    refined = refine_stage(lake, make_staged_df(spark, rows * 2))
    assert by_key(refined.reports.select("report_id", "event_date")) == {
        1: date(2024, 3, 1)
    }
    assert (
        to_local_path(lake.folder(SILVER, "reports")) / "event_date=2024-03-01"
    ).is_dir()
    assert by_key(refined.quarantine.select("report_id", "reason", "MachineName")) == {
        2: ("bad_time", "m"),
        3: ("no_error", None),
    }


def test_raw_to_gold_loads_or_quarantines_every_file_and_ignores_duplicates(
    lake, tmp_path
):
    # The invalid file and timestamp are synthetic.
    files = {
        "1": make_report_document("a", account="A"),
        "2": make_report_document(""),
        "3": make_report_document(on="?"),
        "4": "[1]",
    }
    for duplicates in ({}, {"again/1": files["1"]}):
        gold_df = raw_to_gold(
            lake, write_folder(tmp_path / "export", files | duplicates)
        )
        assert collect_ordered(gold_df) == [(date(2024, 3, 1), "Boom", 2, 2, 1)]
    quarantine_dfs = (
        lake.table(zone, "crashes_quarantine") for zone in (BRONZE, SILVER)
    )
    reason_dfs = [
        quarantine_df.select("path", "reason") for quarantine_df in quarantine_dfs
    ]
    assert list(map(by_key, reason_dfs)) == [{"4": "not_object"}, {"3": "bad_time"}]


def test_merge_export_is_idempotent_per_file_and_null_safe(spark, lake, tmp_path):
    staged_df = make_staged_df(
        spark, [make_staged_report(1, ip=None), make_staged_report(2, ip="a")] * 2
    )
    IpSummary(lake).merge_reports(staged_df, "stage")
    export_dir = write_folder(
        tmp_path / "export",
        {"1": make_report_document(None), "2": make_report_document("")},
    )
    assert by_key(IpSummary(lake).merge_export(export_dir)) == {
        None: (2, 1, 3, "updated"),
        "": (0, 1, 1, "inserted"),
        "a": (2, 0, 2, "unchanged"),
    }
    assert by_key(IpSummary(lake).merge_export(export_dir)) == {
        None: (3, 0, 3, "unchanged"),
        "": (1, 0, 1, "unchanged"),
        "a": (2, 0, 2, "unchanged"),
    }
    write_folder(tmp_path / "export", {"0": make_report_document("a")})
    for expected_added in (1, 0):
        assert by_key(IpSummary(lake).merge_export(export_dir))["a"][1:3] == (
            expected_added,
            3,
        )
    summary_df = lake.table(GOLD, "ip_summary").select("RequestIpAddress", "IpCount")
    assert by_key(summary_df) == {None: 3, "": 1, "a": 3}


def test_late_report_updates_its_event_date_once(spark, lake):
    staged_df = make_staged_df(
        spark,
        2
        * [
            make_staged_report(
                1, timestamp_at(days=0), on=timestamp_at(days=0), account="A"
            ),
            make_staged_report(
                2, timestamp_at(days=1), on=timestamp_at(days=1), account="A"
            ),
            make_staged_report(
                3, timestamp_at(days=300), on=timestamp_at(days=0), account="A"
            ),
        ],
    )
    summary = DailyAccountSummary(lake)
    summary.merge_arrivals(staged_df, before=timestamp_at(days=300))
    assert collect_unordered(summary.merge_arrivals(staged_df)) == Counter(
        [
            ("A", date(2024, 3, 1), 1, 1, 2, "updated"),
            ("A", date(2024, 3, 2), 1, 0, 1, "unchanged"),
        ]
    )
    rerun_df = (
        DailyAccountSummary(lake)
        .merge_arrivals(staged_df)
        .select("error_count", "change_type")
    )
    assert by_key(rerun_df) == {2: "unchanged", 1: "unchanged"}
    assert by_key(summary.table.history.read(spark).select("version", "num_rows")) == {
        0: 2,
        1: 1,
    }
