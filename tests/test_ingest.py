from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_report_document,
    make_stack_frame,
    to_local_path,
    collect_ordered,
    table,
    write_folder,
)
from tracelake.plans.publish import load_trace_table
from tracelake.reports.errors import error_groups
from tracelake.sources.lake import RAW
from tracelake.streaming.counts import count_ips

REPORTS = {
    f"{n:02d}.json": make_report_document(
        f"ip{n % 3}", stack=[make_stack_frame()] * (n % 3)
    )
    for n in range(1, 11)
}
# Sorted by path: the dotfile, ten reports, an empty file and a synthetic malformed file.
FILES = REPORTS | {".marker": "x", "empty.json": "", "sub/broken.txt": "{"}
EXPECTED_IP_BY_PATH = {p: d["Request"]["IpAddress"] for p, d in REPORTS.items()} | {
    "sub/broken.txt": None
}


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def raw(lake):
    return to_local_path(
        write_folder(to_local_path(lake.folder(RAW, "crashes")), FILES)
    )


def test_load_without_staging_reads_stack_frames_from_top_level_json_files(
    lake, tmp_path
):
    names = ("a.json", "b.JSON", "sub/c.json", "_d.json")
    files = {
        name: make_report_document(name, stack=[make_stack_frame()] * 2)
        for name in names
    } | {"e.json": make_report_document()}
    published = load_trace_table(lake, write_folder(tmp_path / "export", files))
    assert (
        collect_ordered(lake.spark.table(published.name).select("RequestIpAddress"))
        == [("a.json",)] * 2
    )
