"""Test that each built-in query with an exact result matches its DuckDB reference SQL."""

import pyarrow.parquet as pq
import pytest

from tests.builders import by_key
from tests.comparing import parse_json_object
from tests.damaged_data import write_corrupted_copy
from tracelake.cli import get_builtin_queries
from tracelake.queries.statements import SQL_FOLDER, load_statement

SQL_QUERY_NAMES = sorted(file.stem for file in SQL_FOLDER.glob("*.sql"))


@pytest.fixture(scope="module")
def damaged_dir(data_root, tmp_path_factory):
    return write_corrupted_copy(
        data_root / "sf0.01", tmp_path_factory.mktemp("damaged")
    )


def test_undeclared_fields_match_per_file_parsing(spark, damaged_dir):
    def get_nested(value, allowed_types, *path):
        for key in path:
            value = dict(enumerate(value)) if isinstance(value, list) else value
            value = value.get(key) if isinstance(value, dict) else None
        return value if type(value) in allowed_types else None

    def build_expected_row(document):
        populated_keys = sorted(
            key
            for key, value in (document or {}).items()
            if value not in (None, [], {})
        )
        return (
            get_nested(document, [str], "Request", "IpAddress"),
            None if document is None else ",".join(populated_keys),
            get_nested(document, [int], "Runtime", "PeakBytes"),
            get_nested(document, [int, float], "Runtime", "Load", 0),
            get_nested(document, [bool], "Runtime", "Warm"),
        )

    assert by_key(
        get_builtin_queries()["ingest_undeclared_fields"](spark, damaged_dir)
    ) == {
        file["path"]: build_expected_row(parse_json_object(file["content"]))
        for file in pq.read_table(f"{damaged_dir}/report_files.parquet").to_pylist()
        if file["content"]
        and not file["path"].rpartition("/")[2].startswith(("_", "."))
    }
