from datetime import date

import pandas as pd
import pytest

from tests.builders import (
    timestamp_at,
    by_key,
    make_report_document,
    collect_ordered,
    write_folder,
)
from tracelake.plans.account_report import AccountReport

MARCH_10 = date(2024, 3, 10)
MARCH_12 = date(2024, 3, 12)


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    # The malformed files and invalid timestamps are synthetic.
    return write_folder(
        tmp_path_factory.mktemp("export"),
        {
            "01.json": make_report_document(
                on="2024-03-10T00:58:27Z", account="A", table="t2"
            ),
            "_02.json": make_report_document(
                on="2024-03-10T23:30:00-05:00", account="A", table="t1"
            ),
            "03.json": make_report_document(on="2024-03-12T08:00:00Z", account="A"),
            "04.json": make_report_document(on="not-a-date", account="B", table="t1"),
            "05.json": make_report_document(
                on="2024-03-12T10:00:00Z", UserCustomData=[]
            ),
            "06.json": make_report_document(on="", account="A", table="t1"),
            "07.json": make_report_document(on="not-a-date", account="A", table="t1"),
            "08.json": '{"OccurredOn": "2024-03-1',
            "09.json": "",
            "10.json": make_report_document(on="2024-03-10", Request=None),
            "11.txt": make_report_document(account="A"),
            "old/12.json": make_report_document(account="A"),
        },
    )


def test_report_sections_return_expected_rows(spark, export):
    report = AccountReport(spark, export, "A")
    assert collect_ordered(report.newest_first()) == [(MARCH_12, 1), (MARCH_10, 2)]
    assert collect_ordered(report.trend()) == [(MARCH_10, 2), (MARCH_12, 1)]
    assert collect_ordered(report.table_counts()) == [("t1", 1), ("t2", 1)]
    assert collect_ordered(report.date_range()) == [(MARCH_10, MARCH_12)]
    assert collect_ordered(report.total()) == [(3,)]
    assert collect_ordered(report.counters()) == [(10, 3)]
    assert by_key(report.rejected()) == {
        "07.json": "bad_time",
        "08.json": "malformed",
        "09.json": "malformed",
    }


def test_null_account_matches_files_without_an_account(spark, export):
    assert by_key(AccountReport(spark, export, None).daily_counts()) == {
        MARCH_10: 1,
        MARCH_12: 1,
    }


def test_report_without_incidents_contains_only_totals(spark, export):
    report = AccountReport(spark, export, "Z")
    assert sorted(collect_ordered(report.summary())) == [
        ("total", "files", 10),
        ("total", "incidents", 0),
    ]
    assert collect_ordered(report.date_range()) == [(None, None)]
    assert collect_ordered(report.total()) == [(0,)]


def test_statistics_match_pandas_describe(spark, tmp_path):
    counts = [1, 2, 3, 10]
    export = write_folder(
        tmp_path,
        {
            f"{day}-{n}.json": make_report_document(
                on=timestamp_at(days=2 * day), account="A"
            )
            for day, count in enumerate(counts)
            for n in range(count)
        },
    )
    [stats] = collect_ordered(AccountReport(spark, export, "A").statistics())
    assert stats == pytest.approx(list(pd.Series(counts).describe()))
