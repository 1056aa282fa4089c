"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import json
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tracelake.sources.datasets import TABLE_SCHEMAS, table_location


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        location = Path(table_location(data_dir, name))
        files = location / "*.parquet" if location.is_dir() else location
        connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` and the query have the same column names, types and rows, in any row order."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def parse_json_object(text: str) -> dict | None:
    """Parse ``text`` as a single JSON object, returning None if it is anything else."""
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(f.name, str(f.type).split("[")[0].split("<")[0]) for f in table.schema]


def _sorted_rows(table: pa.Table) -> list[list]:
    def to_naive_utc(value):
        return value.replace(tzinfo=None) - value.utcoffset() if value.tzinfo else value

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    rows = zip(*(column.to_pylist() for column in table.columns))
    rows = (
        [to_naive_utc(v) if isinstance(v, datetime) else v for v in row] for row in rows
    )
    return sorted(rows, key=sort_key)


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
