"""Validate sketches against exact results, and models against held-out data and simple baselines."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    timestamp_at,
    by_key,
    make_stack_frame,
    collect_ordered,
    make_staged_report,
    make_staged_df,
)
from tests.comparing import connect_duckdb
from tracelake.models import families, forecast, table_guess, unusual
from tracelake.queries import errors
from tracelake.queries import sketches as sketch_queries
from tracelake.queries.statements import prepend_view_definitions
from tracelake.reports import sketches
from tracelake.sources.datasets import read_staged_reports


def run_exact_query(data_dir, sql) -> list[tuple]:
    return connect_duckdb(data_dir).sql(prepend_view_definitions(sql)).fetchall()


@pytest.fixture(scope="module")
def crowd(spark):
    """Return 200,000 skewed rows: a gateway IP with a third of them, ten heavy hitters and a long tail."""
    return spark.range(200_000).selectExpr(
        """named_struct('IpAddress', CASE WHEN id % 3 = 0 THEN 'gateway'
            WHEN id % 400 < 10 THEN concat('heavy', id % 400) ELSE string(id) END) AS Request""",
        "named_struct('Identifier', if(id % 2 = 0, string(id), '')) AS User",
        "named_struct('ClassName', if(id % 2 = 0, 'Even', NULL)) AS Error",
    )


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(crowd):
    estimates = by_key(sketches.approx_distinct_ips(crowd))
    exact_ip_counts = by_key(
        crowd.groupBy("Error.ClassName").agg(F.count_distinct("Request.IpAddress"))
    )
    assert estimates["Even"] == pytest.approx(
        (100_000, exact_ip_counts["Even"], 100_000), rel=0.03
    )
    assert estimates[None] == pytest.approx(
        (100_000, exact_ip_counts[None], 0), rel=0.03
    )
    estimates_with_duplicates = by_key(
        sketches.approx_distinct_ips(crowd.union(crowd).repartition(3))
    )
    assert {k: v[1:] for k, v in estimates_with_duplicates.items()} == {
        k: v[1:] for k, v in estimates.items()
    }


def test_finds_heavy_hitters_when_ip_cardinality_exceeds_sketch_capacity(crowd):
    exact_counts = by_key(
        crowd.groupBy("Request.IpAddress").count().filter("count > 1")
    )
    estimates = by_key(sketches.approx_heavy_ips(crowd, share=0.0016))
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(n - exact_counts[ip]) <= 80 and total == 200_000
        for ip, (n, total) in estimates.items()
    )


def test_weekly_users_counts_each_user_once(spark, data_dir):
    users_by_day = defaultdict(set)
    for day, user in run_exact_query(
        data_dir, "SELECT event_date, user_id FROM staged"
    ):
        if day and user:
            users_by_day[day].add(user)

    def get_weekly_users(day):
        return set().union(
            *(users_by_day.get(day - timedelta(days=offset), ()) for offset in range(7))
        )

    expected = {
        day: (len(daily_users), len(get_weekly_users(day)))
        for day, daily_users in users_by_day.items()
    }
    assert by_key(sketch_queries.approx_weekly_users(spark, data_dir)) == expected


def test_file_size_quantiles_are_within_rank_error_bound(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    sizes_by_zone = defaultdict(list)
    sizes_query = (
        "SELECT object_key, size_bytes FROM bucket_objects ORDER BY size_bytes"
    )
    for key, size in run_exact_query(data_dir, sizes_query):
        if not key.endswith("/"):
            sizes_by_zone[key.split("/")[0] if "/" in key else None].append(size)
    estimates = by_key(sketch_queries.approx_file_size_quantiles(spark, data_dir))
    assert estimates.keys() == sizes_by_zone.keys()
    for zone, (count, *quantiles) in estimates.items():
        assert count == len(sizes_by_zone[zone])
        for p, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, size in enumerate(sizes_by_zone[zone], start=1)
                if size == value
            ]
            assert min(abs(rank - p * count) for rank in ranks) <= 0.001 * count + 1


def test_forecast_learns_weekly_seasonality_and_ignores_outages_and_future_data(spark):
    weekdays = [day for day in range(-77, 0) if timestamp_at(days=day).weekday() < 5]
    days = weekdays + [-5] * 100 + [1] * 500
    rows = [
        make_staged_report(n, on=timestamp_at(days=day), account="A")
        for n, day in enumerate(days)
    ]

    def predict_counts(reports):
        forecast_df = forecast.forecast_daily_errors(
            make_staged_df(spark, reports), date(2024, 3, 1), days=4
        )
        return [
            count
            for count, in collect_ordered(
                forecast_df.orderBy("event_date").select("predicted_count")
            )
        ]

    friday, saturday, sunday, monday = predict_counts(rows)
    assert 0 <= saturday == sunday < friday == monday
    assert predict_counts(rows[:-500]) == [friday, saturday, sunday, monday]


def test_table_predictions_beat_most_frequent_table_per_error_class_baseline(
    spark, data_dir
):
    train_label_counts = defaultdict(Counter)
    held_out = {}
    for report_id, error_class, label, is_before_cutoff in run_exact_query(
        data_dir,
        "SELECT report_id, error_class, table_name, received_at < '2024-04-01' FROM reports",
    ):
        if is_before_cutoff and label is not None:
            train_label_counts[error_class][label] += 1
        else:
            held_out[report_id] = (label, error_class)
    predictions = by_key(errors.predict_missing_tables(spark, data_dir))
    assert {k: v[0] for k, v in predictions.items()} == {
        k: v[0] for k, v in held_out.items()
    }
    assert {predicted for _, predicted in predictions.values()} <= set().union(
        *train_label_counts.values()
    )
    accuracy = np.mean(
        [
            label == predicted
            for label, predicted in predictions.values()
            if label is not None
        ]
    )
    baseline = np.mean(
        [
            label
            == max(
                sorted(train_label_counts[error_class]),
                key=train_label_counts[error_class].get,
                default=None,
            )
            for label, error_class in held_out.values()
            if label is not None
        ]
    )
    assert accuracy >= baseline + 0.4


def test_report_without_known_features_falls_back_to_most_frequent_table_or_null(spark):
    empty_report = make_staged_report(8, Error=None, Request=None)
    unseen_df = make_staged_df(
        spark, [make_staged_report(9, error="New", stack=[None]), empty_report]
    )
    labeled_rows = [
        make_staged_report(n, table=t, Error={"ClassName": t})
        for n, t in enumerate("abb")
    ]
    for training_rows, expected in (
        (labeled_rows + labeled_rows[:1] * 5, "b"),
        ([], None),
    ):
        predictions_df = table_guess.predict(
            unseen_df, table_guess.train(make_staged_df(spark, training_rows))
        )
        assert by_key(predictions_df) == {9: (None, expected), 8: (None, expected)}


def test_clusters_have_low_inertia_and_identical_stacks_share_a_cluster(
    spark, data_dir
):
    methods_by_report = defaultdict(set)
    for report_id, method in run_exact_query(
        data_dir, "SELECT report_id, method FROM frames"
    ):
        methods_by_report[report_id].add(method)
    assignments = by_key(errors.cluster_crash_reports(spark, data_dir))
    assert assignments.keys() == methods_by_report.keys()
    members = defaultdict(list)
    for report_id, (cluster_id, _) in assignments.items():
        members[cluster_id].append(frozenset(methods_by_report[report_id]))

    def compute_inertia(method_sets):
        return sum(
            n - n * n / len(method_sets)
            for n in Counter(m for s in method_sets for m in s).values()
        )

    assert members.keys() <= set(range(20))
    assert all(
        size == len(members[cluster_id]) for cluster_id, size in assignments.values()
    )
    assert sum(len(set(method_sets)) for method_sets in members.values()) == len(
        set().union(*members.values())
    )
    assert sum(map(compute_inertia, members.values())) <= 0.65 * compute_inertia(
        methods_by_report.values()
    )


def test_clustering_handles_fewer_stacks_than_clusters(spark):
    rows = [
        make_staged_report(1, stack=[make_stack_frame("a"), None]),
        make_staged_report(2, stack=[None, make_stack_frame("a", line=9)] * 2),
    ]
    assert by_key(families.cluster_crash_reports(make_staged_df(spark, rows * 2))) == {
        1: (0, 2),
        2: (0, 2),
    }
    assert (
        families.cluster_crash_reports(
            make_staged_df(spark, [make_staged_report(3)])
        ).count()
        == 0
    )


def test_dense_centroid_dimension_is_bounded_regardless_of_method_count(
    spark, monkeypatch
):
    def spy_hashing_tf(**kwargs):
        dimensions.append(kwargs["numFeatures"])
        return original_hashing_tf(**kwargs)

    def make_stack(n):
        shared_frames = [make_stack_frame(f"shared {n % 2} {i}") for i in range(200)]
        return shared_frames + [make_stack_frame(f"own {n} {i}") for i in range(30)]

    dimensions = []
    original_hashing_tf = families.HashingTF
    monkeypatch.setattr(families, "HashingTF", spy_hashing_tf)
    rows = [make_staged_report(n, stack=make_stack(n)) for n in range(70)]
    assignments = by_key(
        families.cluster_crash_reports(
            make_staged_df(spark, rows + rows[:5]), families=2
        )
    )
    assert {assignments[0], assignments[1]} == {(0, 35), (1, 35)}
    assert assignments == {n: assignments[n % 2] for n in range(70)}
    assert max(dimensions) <= 2**14


def test_refine_clusters_converges_to_nearest_centroid_assignments(spark):
    rows = [(list(range(n, n + 6)), 1 + n % 2, 4 if n else 7) for n in range(6)]
    vectors = np.array(
        [[m in methods for m in range(11)] for methods, *_ in rows], dtype=float
    )
    weights, expected = (np.array([row[i] for row in rows]) for i in (1, 2))
    for _ in range(10):
        centroids = [
            np.average(vectors, 0, weights * (expected == cluster_id))
            for cluster_id in (4, 7)
        ]
        expected = np.array([4, 7])[
            ((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        ]
    paths_df = spark.createDataFrame(rows, "methods array<int>, count long, family int")
    refined = (
        families.refine_clusters(paths_df, tolerance=1e-3).orderBy("methods").collect()
    )
    assert [(row.methods, row["count"]) for row in refined] == [row[:2] for row in rows]
    assert (
        [row.family for row in refined] == expected.tolist() != [row[2] for row in rows]
    )


def test_low_volume_scanner_has_highest_anomaly_score(spark, data_dir):
    # Synthetic scanner: a few reports at night, each with a different route and user agent.
    rng = random.Random(3)
    scanner_rows = [
        make_staged_report(
            -n,
            on=timestamp_at(hours=3, seconds=n),
            error="Probe",
            Request={
                "IpAddress": "scanner",
                "Url": f"/admin/x{rng.random()}",
                "Headers": {"User-Agent": f"agent {n}"},
            },
        )
        for n in range(1, 13)
    ]
    reports_df = read_staged_reports(spark, data_dir).unionByName(
        make_staged_df(spark, scanner_rows)
    )
    ranking = unusual.unusual_ip_scores(reports_df).orderBy(F.desc("score")).collect()
    assert ranking[0].ip == "scanner"
    assert ranking[0].report_count < max(row.report_count for row in ranking) / 10
    assert all(np.isfinite(row.score) and row.score >= 0 for row in ranking)
