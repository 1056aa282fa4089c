"""Tests for staging, CSV reports, catalog tables and upserts."""

import csv
import math
from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import (
    timestamp_at,
    collect_unordered,
    by_key,
    make_stack_frame,
    to_local_path,
    collect_ordered,
    make_staged_report,
    make_staged_df,
    table,
)
from tests.comparing import connect_duckdb
from tests.damaged_data import EDGE_CASE_STRINGS
from tracelake.plans.publish import publish_stage
from tracelake.queries import entities, tables
from tracelake.scratch import new_scratch_folder
from tracelake.sources import catalog
from tracelake.sources.csv_files import export_csv_report
from tracelake.sources.lake import GOLD, SILVER, Lake
from tracelake.sources.stage import Stage
from tracelake.sources.upserts import UpsertTable

nullable_text_strategy = st.none() | st.text(
    st.sampled_from(' \t\r\n,"\\#N\0é') | st.characters(codec="utf-8")
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(nullable_text_strategy, nullable_text_strategy), min_size=30))
@example(
    [(a, b) for a in [None, *EDGE_CASE_STRINGS] for b in [None, *EDGE_CASE_STRINGS]]
)
def test_csv_report_round_trips_arbitrary_strings(spark, rows):
    input_df = table(spark, rows, "a string, b string")
    result_df = export_csv_report(input_df, new_scratch_folder(spark, "csv"))
    assert collect_ordered(result_df) == rows


def test_multi_partition_csv_report_overwrites_folder_with_single_ordered_file(
    spark, tmp_path
):
    export_csv_report(spark.range(3), tmp_path)
    df = spark.range(500, numPartitions=12).withColumn("text", F.lit("a\nb"))
    export_csv_report(df, tmp_path)
    [csv_path] = tmp_path.glob("[!.]*.csv")
    with csv_path.open(newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["id", "text"],
            *([str(n), "a\nb"] for n in range(500)),
        ]


def test_csv_report_preserves_nested_values_timestamps_null_rows_and_duplicate_columns(
    spark, tmp_path
):
    row = (["a", None], {"k": None}, timestamp_at(microseconds=1))
    nested_df = table(
        spark, [row], "list array<string>, record struct<k:int>, at timestamp"
    )
    assert collect_ordered(export_csv_report(nested_df, tmp_path)) == [
        ('["a",null]', '{"k":null}', row[2])
    ]
    single_column_rows = [(None,), ("",), (" ",), ("x",)]
    assert (
        collect_ordered(
            export_csv_report(table(spark, single_column_rows, "ip string"), tmp_path)
        )
        == single_column_rows
    )
    assert collect_ordered(export_csv_report(spark.range(0), tmp_path)) == []
    duplicate_columns_df = spark.sql("SELECT 1 a, 2 A, NULL")
    assert collect_ordered(export_csv_report(duplicate_columns_df, tmp_path)) == [
        (1, 2, None)
    ]


@pytest.mark.parametrize(
    "file_format, compression, header, ending",
    [
        ("parquet", "snappy", True, ".snappy.parquet"),
        ("orc", "zlib", True, ".zlib.orc"),
        ("json", "gzip", True, ".json.gz"),
        ("csv", "gzip", True, ".csv.gz"),
        ("csv", "none", False, ".csv"),
    ],
)
def test_stage_reads_all_appended_chunks(
    spark, tmp_path, file_format, compression, header, ending
):
    rows = list(enumerate([None, *EDGE_CASE_STRINGS]))
    chunk_df = table(spark, rows, "id long, ip string")
    stage = Stage(tmp_path / "stage", file_format, compression, header)
    assert not stage.exists()
    stage.append(chunk_df)
    stage.append(chunk_df)
    assert collect_unordered(stage.read(spark, chunk_df.schema)) == Counter(rows * 2)
    assert all(file.endswith(ending) for file in stage.read(spark).inputFiles())


def test_stage_merges_chunk_schemas(spark, tmp_path):
    stage = Stage(tmp_path)
    stage.append(spark.sql("SELECT 1 id, 'm' machine, named_struct('ip', 'a') request"))
    stage.append(spark.sql("SELECT 2 id, named_struct('host', 'h', 'ip', 'b') request"))
    result_df = stage.read(spark).select("id", "machine", "request.ip", "request.host")
    assert by_key(result_df) == {1: ("m", "a", None), 2: (None, "b", "h")}


@pytest.mark.parametrize("options", [{}, {"batches": 3}, {"files": 2}])
def test_publish_overwrites_wide_table(spark, lake, options):
    stack_traces = ([make_stack_frame()] * 12, [], None)
    staged_df = make_staged_df(
        spark,
        [make_staged_report(n, stack=frames) for n, frames in enumerate(stack_traces)],
    )
    for _ in range(2):
        published = publish_stage(lake, staged_df, **options)
    assert (published.row_count, len(published.preview)) == (12, 10)
    assert catalog.table_details(spark, published.name)["Type"] == "MANAGED"
    assert spark.table(published.name).columns == [
        "ErrorMessage",
        "ErrorClassName",
        "ErrorFileName",
        "StackTrace",
        "MachineName",
        "RequestHostName",
        "RequestUrl",
        "RequestHttpMethod",
        "RequestIpAddress",
        "QueryString",
        "Headers",
        "Data",
    ]


def test_new_catalog_attaches_and_overwrites_existing_tables(spark, lake):
    df = spark.range(4).withColumn("odd", (F.col("id") % 2).cast("int"))
    lake.overwrite_table(SILVER, "plain", df)
    lake.overwrite_table(GOLD, "split", df, ["odd"])
    new_lake = Lake(spark, lake.root, f"{lake.name}_later")
    new_lake.attach()
    assert (
        collect_unordered(new_lake.table(SILVER, "plain"))
        == collect_unordered(new_lake.table(GOLD, "split"))
        == collect_unordered(df)
    )
    assert new_lake.overwrite_table(GOLD, "split", df.limit(1), ["odd"]).count() == 1


@pytest.mark.parametrize("path", ["", "..", "a/../..", "/etc"])
def test_lake_rejects_paths_outside_zone(lake, path):
    with pytest.raises(ValueError):
        lake.folder(SILVER, path)


def test_run_sql_preserves_current_database_on_failure(spark, lake):
    with pytest.raises(PySparkException):
        catalog.run_sql(spark, "SELECT * FROM missing", lake.database(SILVER))
    assert spark.catalog.currentDatabase() == "default"


def test_catalog_inventory_reports_row_counts_and_excludes_temp_views(spark, data_dir):
    spark.range(1).createOrReplaceTempView("just_a_view")
    inventory = by_key(tables.catalog_inventory(spark, data_dir).drop("database_name"))
    report_count, frame_count = (
        connect_duckdb(data_dir)
        .execute("SELECT count(*), sum(len(Error.StackTrace)) FROM crash_reports")
        .fetchone()
    )
    assert inventory == {
        "error_traces": (False, report_count),
        "error_frames": (False, frame_count),
        "creatures": (False, count_valid_files(data_dir, "creature_files")[3]),
        "moves": (False, count_valid_files(data_dir, "move_files")[3]),
        "types": (True, count_valid_files(data_dir, "type_files")[3]),
    }


def count_valid_files(data_dir, table_name) -> dict[int, int]:
    count_sql = f"SELECT harvest_no, count(*) FROM {table_name} WHERE json_valid(content) GROUP BY ALL"
    return dict(connect_duckdb(data_dir).sql(count_sql).fetchall())


def test_history_lists_each_write_in_order(spark, data_dir):
    history = collect_ordered(
        entities.table_load_history(spark, data_dir).orderBy("version")
    )
    counts = count_valid_files(data_dir, "creature_files")
    assert [row[:4] for row in history] == [
        (0, "WRITE", "errorifexists", counts[1]),
        (1, "WRITE", "overwrite", counts[2]),
        (2, "WRITE", "overwrite", counts[3]),
    ]
    assert [row[4] for row in history] == sorted(row[4] for row in history)


@pytest.mark.parametrize(
    "query", [tables.split_into_batches, tables.append_table_batches]
)
def test_batches_are_disjoint_complete_and_balanced(spark, data_dir, query):
    rows = collect_ordered(query(spark, data_dir))
    addresses_sql = "SELECT report_id, Request.IpAddress FROM crash_reports"
    expected_rows = connect_duckdb(data_dir).sql(addresses_sql).fetchall()
    assert Counter(row[:2] for row in rows) == Counter(expected_rows)
    batch_sizes = Counter(row[2] for row in rows)
    assert batch_sizes.keys() == set(range(1, 11))
    assert all(
        abs(size - len(rows) / 10) <= 2 * math.sqrt(len(rows))
        for size in batch_sizes.values()
    )
    assert all(size == batch_sizes[row[2]] for row in rows for size in row[3:])


def test_repartition_distributes_skewed_rows_evenly_across_files(spark, data_dir):
    rows_per_file = by_key(tables.repartition_for_write(spark, data_dir))
    [total_rows] = (
        connect_duckdb(data_dir)
        .execute("SELECT count(*) FROM crash_reports")
        .fetchone()
    )
    assert rows_per_file.keys() == set(range(1, 201))
    assert sum(rows_per_file.values()) == total_rows
    assert max(rows_per_file.values()) - min(rows_per_file.values()) <= 1


def test_upserts_match_dict_model_across_replays_deletes_and_snapshots(spark, lake):
    schema = "key string, value int"
    upsert_table = UpsertTable(
        spark, lake.folder(GOLD, "keyed"), schema, ["key"], most_folders=2
    )
    expected = {}
    assert by_key(upsert_table.read()) == expected
    steps = [
        ({"a": 1, None: 2, "": 3}, []),
        ({None: 4}, ["a"]),
        ({}, [""]),
        ({"a": None}, [None]),
    ]
    for step, (updates, deleted_keys) in enumerate(steps):
        changes_df = table(
            spark, (updates | dict.fromkeys(deleted_keys, -1)).items(), schema
        )
        upsert_table.upsert(
            changes_df, f"step {step}", removed=F.col("value").eqNullSafe(-1)
        )
        upsert_table.upsert(table(spark, [("replayed", 0)], schema), "step 0")
        expected = {
            key: v for key, v in (expected | updates).items() if key not in deleted_keys
        }
        assert by_key(upsert_table.read()) == expected
        assert (
            len(
                {
                    to_local_path(file).parent
                    for file in upsert_table.read().inputFiles()
                }
            )
            <= 2
        )
    lake.attach()
    assert by_key(lake.table(GOLD, "keyed")) == expected


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    upsert_table = UpsertTable(spark, tmp_path / "keyed", "id long", ["id"])
    upsert_table.upsert(spark.range(1), "first")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(upsert_table.history, "record", lambda *_, **__: 1 / 0)
        upsert_table.upsert(spark.range(5), "second")
    assert collect_ordered(upsert_table.read()) == [(0,)]
    upsert_table.upsert(spark.range(2), "second")
    assert sorted(collect_ordered(upsert_table.read())) == [(0,), (1,)]


def test_small_upserts_avoid_full_rewrite_and_bound_superseded_folders(spark, tmp_path):
    upsert_table = UpsertTable(
        spark, tmp_path / "keyed", "id long", ["id"], most_folders=4
    )
    upsert_table.upsert(spark.range(10_000), "all")
    for step in range(50):
        changes_df = spark.range(step, step + 1, numPartitions=1)
        upsert_table.upsert(changes_df, f"step {step}", removed=step % 2 == 0)
        assert "changes-000000000000" in upsert_table.history.latest()["folders"]
        assert len(upsert_table.superseded_folders()) <= 12
    assert upsert_table.read().count() == 10_000 - 25
