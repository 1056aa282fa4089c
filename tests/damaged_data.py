"""Build a corrupted dataset by randomly replacing values with synthetic edge cases."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tracelake.sources.datasets import COLLECTION_TABLES, TABLE_SCHEMAS, table_location

EDGE_CASE_STRINGS = [
    "",
    " ",
    "  x ",
    "é😀",
    "\uffff",
    "a,b",
    '"q"',
    '""',
    "\\N",
    "\\",
    'a\\"b',
    "'",
    "l1\nl2",
    "l1\r\nl2",
    "cr\rx",
    "\t",
    "#c",
    "null",
    "x" * 3000,
    "1.2.3.4\n",
    "01.2.3.4",
    "١٢٣",
    "a|b",
    "a::b",
    "﻿b",
    "\0z",
    " ",
    "unknown",
    "/1/2//3/x4/5?6/7",
    "4.10.0",
    "04.1.0",
    "..",
    "_h",
]
EDGE_CASE_TIMESTAMPS = [
    "2024-02-30T00:00:00Z",
    "2024-02-29",
    "2024-02-29Z",
    "2024-03-01T24:00:00Z",
    " 2024-03-01",
    "2024-03-01T10:00:00.1234567Z",
    "2024-03-01T10:00:00.1+18:00",
    "2024-03-01T10:00:00+18:01",
    "2024-03-01\n",
    "2024-03-10T02:30:00",
    "1969-12-31T23:59:59.5Z",
    "1500-01-01",
    "2999-01-01",
]
EDGE_CASE_PATH_PREFIXES = [
    "_dir/",
    ".d/e/",
    "k=v/",
    "é ",
    "[1]",
    "{a,b}",
    "%20",
    "*",
    "a#b?",
    "x.json/",
    "a:b",
]
NON_NULLABLE_COLUMNS = ("report_id", "source_file", "received_at")


def write_corrupted_copy(source: str, target: Path) -> str:
    """Write a corrupted copy of a dataset, keeping keys unique and duplicate reports identical."""
    rng = random.Random(1)

    def corrupt_value(value, key=None):
        if key in NON_NULLABLE_COLUMNS:
            return value
        if rng.random() < 0.03:
            return None
        if isinstance(value, str) and rng.random() < 0.1:
            return rng.choice(
                EDGE_CASE_TIMESTAMPS if key == "OccurredOn" else EDGE_CASE_STRINGS
            )
        if isinstance(value, dict):
            return {k: corrupt_value(v, k) for k, v in value.items()}
        if isinstance(value, list):
            return [
                (
                    (v[0], corrupt_value(v[1]))
                    if isinstance(v, tuple)
                    else corrupt_value(v)
                )
                for v in value
            ]
        return value

    def corrupt_types(value):
        if isinstance(value, (int, float, list)) and rng.random() < 0.02:
            return rng.choice(["seven", True, {}])
        if isinstance(value, dict):
            return {k: corrupt_types(v) for k, v in value.items()}
        return list(map(corrupt_types, value)) if isinstance(value, list) else value

    def corrupt_json(text, change_types):
        try:
            value = json.loads(text)
        except (TypeError, ValueError):
            return text
        if rng.random() < 0.05:
            with_trailing_data = [text + suffix for suffix in (" x", "]", ",1")]
            return rng.choice([*with_trailing_data, f"[{text}]", " ", "null", "{}"])
        value = corrupt_types(value) if change_types else value
        return json.dumps(corrupt_value(value), ensure_ascii=rng.random() < 0.5)

    for name in TABLE_SCHEMAS:
        original = pq.read_table(table_location(source, name))
        rows = original.to_pylist()
        if name == "crash_reports":
            corrupted_by_id = {
                row["report_id"]: {k: corrupt_value(v, k) for k, v in row.items()}
                for row in rows
            }
            rows = [corrupted_by_id[row["report_id"]] for row in rows]
            rows += rows[:1] * (len(rows) // 2)
        for row in rows:
            for column in {"content", "body"} & row.keys():
                row[column] = corrupt_json(
                    row[column], name in COLLECTION_TABLES.values()
                )
            if "path" in row and rng.random() < 0.3:
                row["path"] = rng.choice(EDGE_CASE_PATH_PREFIXES) + row["path"]
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), table_location(target, name)
        )
    return str(target)
