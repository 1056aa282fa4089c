import hashlib
import os

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from tests.builders import (
    by_key,
    make_report_document,
    read_folder_files,
    make_stack_frame,
    to_local_path,
    collect_ordered,
    table,
    write_folder,
)
from tracelake.plans.landing import compact_raw_files, land_raw_files
from tracelake.sources import documents, files, storage
from tracelake.sources.lake import BRONZE, RAW

# Synthetic files with names and contents that Spark's built-in readers would skip or alter.
EDGE_CASE_FILES = {
    "a.json": b"{}",
    "empty.json": b"",
    "_hidden.json": b"1",
    ".dot": b"\r\n",
    "_dir/k=v/deep [1]*:%20.json": b"\xff\xfe\0 not UTF-8",
    "not really.gz": "é".encode(),
}


@pytest.fixture
def export(tmp_path):
    return write_folder(tmp_path / "export", EDGE_CASE_FILES)


def test_listing_includes_all_files(spark, export):
    sizes = by_key(files.list_folder(spark, export).select("path", "size_bytes"))
    assert sizes == {path: len(content) for path, content in EDGE_CASE_FILES.items()}


def test_listing_is_complete_for_tree_too_large_for_one_task(spark, tmp_path):
    paths = {f"{n}/{m}/file" for n in range(25) for m in range(22)} | {
        "deep/" * 30 + "file"
    }
    folder = write_folder(tmp_path, dict.fromkeys(paths, ""))
    assert by_key(files.list_folder(spark, folder)).keys() == paths


def test_json_only_includes_empty_and_hidden_files_but_does_not_recurse(spark, export):
    content_by_path = by_key(
        files.open_export(spark, export, json_only=True).select("path", "content")
    )
    assert content_by_path == {"a.json": "{}", "empty.json": "", "_hidden.json": "1"}


def test_missing_folder_raises_and_empty_folder_returns_no_rows(spark, tmp_path):
    assert files.open_export(spark, tmp_path).count() == 0
    with pytest.raises(FileNotFoundError):
        files.list_folder(spark, tmp_path / "typo")


def test_landing_copies_bytes_overwrites_existing_files_and_preserves_others(
    lake, export
):
    raw_dir = lake.folder(RAW, "crashes")
    write_folder(
        to_local_path(raw_dir), {"a.json": "older and longer", "other.json": "stays"}
    )
    for _ in range(2):
        assert by_key(land_raw_files(lake, export)) == {
            path: (
                f"Raw/crashes/{path}",
                len(content),
                hashlib.sha256(content).hexdigest(),
            )
            for path, content in EDGE_CASE_FILES.items()
        }
        assert read_folder_files(raw_dir) == EDGE_CASE_FILES | {"other.json": b"stays"}
    assert sorted(os.listdir(to_local_path(lake.root))) == [
        "Bronze",
        "Gold",
        "Raw",
        "Silver",
        "Stage",
    ]


def test_resumed_landing_copies_only_missing_files(lake, export):
    write_folder(to_local_path(lake.folder(RAW, "crashes")), {"a.json": "{}"})
    manifest_df = land_raw_files(lake, export, only_missing=True)
    assert by_key(manifest_df).keys() == EDGE_CASE_FILES.keys() - {"a.json"}


def test_compacted_files_can_be_restored(lake, export, tmp_path):
    for _ in range(2):
        compacted_df = compact_raw_files(lake, export)
    restored_dir = str(tmp_path / "restored")
    export_df = files.open_export(lake.spark, lake.folder(BRONZE, "report_files"))
    files.write_files(export_df, restored_dir, keep_times=True)
    skipped_paths = ("empty.json", "_hidden.json", ".dot")
    assert read_folder_files(restored_dir) == {
        p: content for p, content in EDGE_CASE_FILES.items() if p not in skipped_paths
    }
    assert (
        len(
            {os.stat(f"{f}/a.json").st_mtime_ns // 1000 for f in (export, restored_dir)}
        )
        == 1
    )
    assert len(compacted_df.inputFiles()) == 1
    assert read_folder_files(export) == EDGE_CASE_FILES


def test_task_retry_leaves_no_missing_or_duplicate_files(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    files_df = spark.range(30_000, numPartitions=2).selectExpr(
        "string(id) path", "'{}' content"
    )
    manifest_df = files.write_files(
        files_df.mapInArrow(fail_on_first_attempt, files_df.schema), tmp_path
    )
    assert (
        by_key(manifest_df).keys()
        == set(os.listdir(tmp_path))
        == set(map(str, range(30_000)))
    )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    traversal_df = table(spark, [("../out.json", "{}")], "path string, content string")
    with pytest.raises(PythonException, match="not a path inside the folder"):
        files.write_files(traversal_df, tmp_path / "inside")
    assert read_folder_files(str(tmp_path)) == {}


def test_folder_interface_supports_remote_storage():
    folder = storage.Folder("mock:///bucket/a prefix")
    assert not folder.exists()
    folder.create()
    folder.each(folder.write, ["a", "b"], [b"1", b"22"])
    assert {(e.path, e.size_bytes) for e in folder.entries()} == {("a", 1), ("b", 2)}
    assert folder.each(folder.read, ["b", "a"]) == [b"22", b"1"]


@pytest.fixture
def reports(tmp_path):
    # The malformed files are synthetic.
    return write_folder(
        tmp_path / "reports",
        {
            "1.json": make_report_document(
                "a", account="A", stack=[make_stack_frame()], Unknown={"x": 1}
            ),
            "2.json": make_report_document(
                "b",
                stack=[[], make_stack_frame()],
                UserCustomData={"attempt": 2.0},
                User=[],
            ),
            "cut.json": '{"Request": {"IpAddress": "c"}, "Err',
            "list.json": '[{"Request": {"IpAddress": "d"}}]',
            "empty.json": "",
        },
    )


def test_scan_returns_one_row_per_file_and_isolates_type_mismatches(spark, reports):
    result_df = documents.scan_json_documents(spark, reports).selectExpr(
        "path",
        "Request.IpAddress",
        "array_size(Error.StackTrace)",
        "UserCustomData.attempt",
    )
    assert by_key(result_df) == {
        "1.json": ("a", 1, None),
        "2.json": ("b", 2, "2.0"),
        "cut.json": (None, None, None),
        "list.json": (None, None, None),
    }


def test_scan_accepts_file_list_and_infers_schema(spark, reports):
    paths = [f"{reports}/1.json", f"{reports}/cut.json", f"{reports}/empty.json"]
    result_df = documents.scan_json_documents(spark, paths, schema=None)
    assert by_key(result_df.select("path", "Unknown.x")) == {
        paths[0]: 1,
        paths[1]: None,
    }


def test_tolerant_scan_reports_rejected_files(spark, reports):
    scan = documents.scan_json_tolerant(
        files.open_export(spark, reports, json_only=True)
    )
    assert by_key(scan.parsed.select("path", "Request.IpAddress")) == {
        "1.json": "a",
        "2.json": "b",
    }
    assert by_key(scan.rejected) == {
        "cut.json": "malformed",
        "empty.json": "malformed",
        "list.json": "not_object",
    }


def test_json_lines_scan_merges_schemas(spark, tmp_path):
    content_by_path = {
        "a.json": '{"id": 1}\n{"id": 2}',
        "b.json": '{"id": 3, "x": "y"}',
    }
    folder = write_folder(tmp_path, content_by_path)
    result_df = documents.scan_json_lines(spark, folder).orderBy("id")
    assert collect_ordered(result_df) == [(1, None), (2, None), (3, "y")]


def test_scan_preserves_number_formatting_in_maps_and_types_in_nested_json(
    spark, tmp_path
):
    numbers = ["12345678.5", "0.0001", "1.50", "1E3", "7"]
    members = ", ".join(f'"k{number}": {number}' for number in numbers)
    members += ', "text": "2.0", "nested": [3]'
    text = '{"Error": {"Data": [4]}, "UserCustomData": {' + members + "}}"
    [row] = documents.scan_json_documents(
        spark, write_folder(tmp_path, {"a": text})
    ).collect()
    assert row.UserCustomData == {f"k{n}": n for n in numbers} | {
        "text": "2.0",
        "nested": "[3]",
    }
    assert row.Error.Data == "[4]"


def test_write_files_limits_arrow_batch_size(spark, tmp_path):
    def prefix_paths_with_batch_size(batches):
        for batch in batches:
            paths = [f"{batch.num_rows}/{path}" for path in batch["path"].to_pylist()]
            yield batch.set_column(0, "path", pa.array(paths))

    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    files_df = spark.range(60, numPartitions=1).selectExpr(
        "string(id) AS path", "repeat('x', 250000) AS content"
    )
    files_df = files_df.mapInArrow(
        prefix_paths_with_batch_size, "path string, content string"
    )
    manifest = files.write_files(files_df, tmp_path, read_back=True).collect()
    assert [row.size_bytes for row in manifest] == [250_000] * 60
    assert max(int(row.path.split("/")[0]) for row in manifest) <= 16
    assert spark.conf.get(conf_key) == original_value


def test_read_batches_are_split_by_size_without_splitting_large_files():
    listing = pa.record_batch({"size_bytes": [1 << 20] * 5 + [50 << 20, 0]})
    assert [batch.num_rows for batch in files._split_batch_by_size(listing)] == [
        2,
        2,
        1,
        1,
        1,
    ]
