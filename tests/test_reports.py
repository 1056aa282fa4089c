"""Test report boundary conditions on small synthetic datasets against hand-computed values."""

from collections import Counter
from datetime import date

import pytest

from tests.builders import (
    timestamp_at,
    collect_unordered,
    by_key,
    make_stack_frame,
    collect_ordered,
    make_staged_report,
    make_staged_df,
    table,
)
from tracelake.operators import incidents, profiling, traces
from tracelake.reports import accounts, clients, errors, stacks

FILES_SCHEMA = (
    "collection_name string, file_name string, harvest_no int, content string"
)


@pytest.fixture
def staged(spark):
    """Return a factory that builds a staged DataFrame containing each given report twice."""

    def make_df(*reports: dict):
        return make_staged_df(
            spark,
            [
                make_staged_report(report_id, **fields)
                for report_id, fields in enumerate(reports)
            ]
            * 2,
        )

    return make_df


def make_daily_reports(
    counts_by_day: dict[int, int], account: str = "A", **fields
) -> list[dict]:
    """Build the given number of reports for each day of March."""
    days = Counter(counts_by_day).elements()
    return [
        {"account": account, "on": timestamp_at(days=day - 1), **fields} for day in days
    ]


def march_date(day: int) -> date:
    return date(2024, 3, day)


def test_account_statistics_cover_active_days_only(staged):
    reports_df = staged(
        *make_daily_reports({1: 1, 2: 2, 5: 3, 9: 10}),
        *make_daily_reports({3: 2}, ""),
        {"account": None},
    )
    assert by_key(accounts.all_accounts_summary(reports_df)) == {
        "A": (
            march_date(1),
            march_date(9),
            16,
            4,
            4,
            pytest.approx((50 / 3) ** 0.5),
            1,
            1.75,
            2.5,
            4.75,
            10,
        ),
        "": (march_date(3), march_date(3), 2, 1, 2, None, 2, 2, 2, 2, 2),
    }


def test_table_share_denominator_includes_reports_without_table(staged):
    reports_df = staged(
        *({"account": "A", "table": name} for name in ("t", "t", "", None))
    )
    assert by_key(accounts.all_accounts_table_counts(reports_df).drop("account")) == {
        "t": (2, 0.5),
        "": (1, 0.25),
    }


def test_weekly_moving_average_looks_back_six_calendar_days(staged):
    trend_df = accounts.account_daily_trend(
        staged(*make_daily_reports({1: 7, 7: 14, 8: 7}))
    )
    assert by_key(trend_df.drop("account")) == {
        march_date(1): (7, 1, 7),
        march_date(7): (14, 3, 21),
        march_date(8): (7, 3, 28),
    }


def test_spike_requires_five_errors_and_three_times_prior_mean(staged):
    reports_df = staged(
        *make_daily_reports({1: 4, 2: 28, 16: 6}, "exactly", table="t"),
        *make_daily_reports({2: 29, 16: 6}, "just under"),
        *make_daily_reports({1: 4}, "few"),
    )
    assert collect_unordered(accounts.account_error_spikes(reports_df)) == Counter(
        [
            ("exactly", march_date(2), 28, 4, "t"),
            ("exactly", march_date(16), 6, 28, "t"),
            ("just under", march_date(2), 29, 0, None),
        ]
    )


def test_trend_line_treats_missing_days_as_zero(staged):
    trend_lines_df = accounts.account_trend_lines(
        staged(*make_daily_reports({1: 1, 3: 5}), *make_daily_reports({1: 9}, "once"))
    )
    assert by_key(trend_lines_df) == {"A": (march_date(1), 3, pytest.approx(2), 0)}


def test_ip_ranking_breaks_ties_by_byte_order(staged):
    ips = ["z", "z", "😀", "\uffff", "é", "a", "B", "", None]
    reports_df = staged(*({"ip": ip, "account": "A"} for ip in ips))
    assert by_key(clients.top_ips_per_account(reports_df).drop("account")) == {
        1: ("z", 2, 2 / 7),
        **{rank: (ip, 1, 1 / 7) for rank, ip in enumerate("Baé\uffff", start=2)},
    }
    assert by_key(clients.ip_concentration(reports_df)) == {
        ip: (4 if ip == "z" else 2, rank, 2 + 2 * rank, (2 + 2 * rank) / 14)
        for rank, ip in enumerate("zBaé\uffff😀", start=1)
    }
    distinct_df = clients.distinct_ips(traces.project_attribute(reports_df))
    assert collect_unordered(distinct_df) == Counter((ip,) for ip in set(ips))


def test_ip_profile_counts_undated_reports_and_ignores_empty_values(staged):
    reports_df = staged(
        {"account": "A", "user": "u", "error": "b", "on": timestamp_at(hours=2)},
        {"account": "", "user": "", "error": "a", "on": "2024-03-01T03:00:00+02:00"},
        {"account": "B", "user": "u", "error": None, "on": "never"},
        {"ip": ""},
    )
    assert by_key(clients.ip_profiles(reports_df)) == {
        "192.0.2.1": (3, 2, 1, 0, timestamp_at(hours=1), timestamp_at(hours=2), "a"),
    }


def test_ip_is_new_only_on_first_seen_date(staged):
    reports_df = staged(
        *make_daily_reports({1: 2, 4: 1}, ip="a"),
        *make_daily_reports({4: 1, 5: 1}, ip="b"),
    )
    assert by_key(clients.new_and_returning_ips(reports_df)) == {
        march_date(1): (1, 1, 0, 1),
        march_date(4): (2, 1, 1, 2),
        march_date(5): (1, 0, 1, 2),
    }


def test_release_versions_are_sorted_numerically(staged):
    occurrences = [
        ("4.8.0", "a"),
        ("4.9.0", "b"),
        ("4.10.0", "a"),
        ("4.10.0", "b"),
        ("4.10.0", "b"),
    ]
    reports_df = staged(
        *({"Version": version, "error": error} for version, error in occurrences)
    )
    assert collect_unordered(errors.release_comparison(reports_df)) == Counter(
        [
            ("4.8.0", "a||", 1, 0, "new"),
            ("4.9.0", "b||", 1, 0, "new"),
            ("4.10.0", "a||", 1, 0, "returned"),
            ("4.10.0", "b||", 2, 1, "ongoing"),
        ]
    )


def test_hotspot_requires_more_than_half_of_hourly_reports(staged):
    machines_by_hour = {0: "mmmmmnnnnn", 1: "mmmmmnnnn", 2: "mmmm"}
    reports_df = staged(
        *(
            {"MachineName": m, "on": timestamp_at(hours=h)}
            for h in machines_by_hour
            for m in machines_by_hour[h]
        )
    )
    assert collect_ordered(errors.machine_hotspots(reports_df)) == [
        (timestamp_at(hours=1), "m", 5, 9, 1)
    ]


def test_follow_on_error_window_is_five_minutes_inclusive(staged):
    errors_by_second = {0: "a", 300: "b", 600.000001: "a", 601: "c"}
    reports_df = staged(
        *(
            {"user": "u", "on": timestamp_at(seconds=s), "error": e}
            for s, e in errors_by_second.items()
        )
    )
    assert collect_unordered(errors.follow_on_errors(reports_df)) == Counter(
        [("a", "b", 1, 1, 0.5), ("a", "c", 1, 1, 0.5)]
    )


def test_lift_uses_all_reports_as_baseline(staged):
    occurrences = [
        ("a", "m"),
        ("a", "n"),
        ("b", "n"),
        ("b", ""),
        ("b", ""),
        ("c", None),
    ]
    reports_df = staged(
        *({"error": error, "MachineName": machine} for error, machine in occurrences)
    )
    assert by_key(
        errors.error_group_drivers(reports_df, ["MachineName"]).drop("field_path")
    ) == {
        "a||": ("m", 1, 2, 1 / 6, 3),
        "b||": ("n", 1, 3, 1 / 3, 1),
    }


def test_stack_frames_are_counted_by_occurrence_report_and_throw_site(staged):
    library_frame = make_stack_frame("lib", file="/vendor/x.php")
    app_frame = make_stack_frame("own", file="/shop.php")
    reports_df = staged(
        {"stack": [library_frame, app_frame, library_frame]},
        {"stack": [app_frame]},
        {"stack": [library_frame]},
        {},
    )
    assert by_key(
        stacks.hot_stack_frames(reports_df).drop("file_name", "line_number")
    ) == {
        "lib": (3, 2, 2),
        "own": (2, 2, 1),
    }
    assert by_key(stacks.application_frame_blame(reports_df).drop("file_name")) == {
        "own": (2, 1, 1.5),
        None: (2, 1, None),
    }
    frames_df = traces.explode_stack_frames(reports_df).select(
        "report_id", "frame_no", "method_name"
    )
    assert collect_unordered(frames_df) == Counter(
        2 * [(0, 1, "lib"), (0, 2, "own"), (0, 3, "lib"), (1, 1, "own"), (2, 1, "lib")]
    )


def test_incident_is_unassigned_only_when_account_is_missing(staged):
    reports_df = staged(
        {"table": "t"}, {"account": "", "table": "u"}, {"on": "never", "table": "v"}
    )
    assert set(
        collect_ordered(incidents.unassigned_incidents(reports_df).select("table_name"))
    ) == {("t",)}


def test_map_key_profile_is_case_sensitive(staged):
    reports_df = staged(
        *({"UserCustomData": data} for data in ({"k": "", "K": "v"}, {"k": None}, {}))
    )
    profile_df = profiling.map_key_profile(reports_df, ["UserCustomData"]).drop(
        "map_name"
    )
    assert by_key(profile_df) == {"k": (4, 4, 1), "K": (2, 0, 1)}
