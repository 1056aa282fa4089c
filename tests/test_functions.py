import json
from datetime import date, datetime, timedelta, timezone
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.builders import by_key, table
from tracelake import schemas
from tracelake.functions import json_text, paths, text, times


def evaluate_column_function(spark, function, inputs) -> dict:
    input_df = table(spark, [(value,) for value in inputs], "value string")
    return by_key(input_df.select("value", function(F.col("value"))))


def utc_datetime(*parts) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def test_valid_timestamp_parses_to_local_date_and_utc_instant(spark):
    expected = {
        "2024-02-29": utc_datetime(2024, 2, 29),
        "2024-02-01T23:30:00-05:00": utc_datetime(2024, 2, 2, 4, 30),
        "2024-02-01 00:10:00+18:00": utc_datetime(2024, 1, 31, 6, 10),
        "2024-03-10T02:30:00": utc_datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00.000001Z": utc_datetime(2024, 3, 10, 2, 30, 0, 1),
        "1969-12-31T23:59:59.5-00:00": utc_datetime(1969, 12, 31, 23, 59, 59, 500000),
    }
    assert evaluate_column_function(spark, times.event_instant, expected) == expected
    assert evaluate_column_function(spark, times.event_date, expected) == {
        value: date.fromisoformat(value[:10]) for value in expected
    }
    assert evaluate_column_function(
        spark, lambda value: times.utc_date(times.event_instant(value)), expected
    ) == {value: instant.date() for value, instant in expected.items()}
    floored_to_hour = evaluate_column_function(
        spark,
        lambda v: times.floor_to_interval(times.event_instant(v), timedelta(hours=1)),
        expected,
    )
    assert floored_to_hour == {
        v: t.replace(minute=0, second=0, microsecond=0) for v, t in expected.items()
    }


@pytest.mark.parametrize("function", [times.event_date, times.event_instant])
def test_invalid_timestamp_parses_to_null(spark, function):
    invalid = [
        None,
        "",
        "unknown",
        "2024",
        "2024-3-1",
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "2024-02-30T10:00:00Z",
        "2024-03-01T24:00:00Z",
        "2024-03-01T10:60:00",
        "2024-03-01T10:00",
        "2024-03-01T10:00:60Z",
        "2024-03-01T10:00:00.",
        "2024-03-01T10:00:00.1234567",
        "2024-03-01Z",
        "2024-03-01t10:00:00z",
        "2024-03-01T10:00:00+0100",
        "01/03/2024 10:00",
        "2024-03-01T10:00:00+18:01",
        "2024-03-01T10:00:00 UTC",
        " 2024-03-01",
        "2024-03-01\n",
    ]
    assert evaluate_column_function(spark, function, invalid) == dict.fromkeys(invalid)


def test_json_status_matches_strict_parser(spark):
    # Synthetic documents, truncated at every position or followed by various trailing characters.
    valid_json = '{"a": [1, {"b": "x\\n\\u00e9"}, -2.5e3], "a": null, "c": {}}'
    texts = {valid_json[:length] for length in range(len(valid_json) + 1)}
    texts |= {
        valid_json + suffix
        for suffix in (" \r\n", "x", "]", "}", ",1", "{}", ",{}", "//c", "],[1")
    }
    texts |= {
        " ",
        "null",
        "404",
        "404 x",
        '"s"',
        "[]",
        "[{}]",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
    }
    texts |= {
        '{"a":1,}',
        '{"a":"x\ny"}',
        '{"a":"\\q"}',
        "\ufeff{}",
        "\t{}",
        "1,2",
        "true",
    }
    texts |= {'{"c": {"x": nope}, "z": 1}', '{"c": {"x": 1,}}', '{}],"x":[{}', "{}]}"}

    def get_expected_status(value):
        try:
            parsed = json.loads(value, parse_constant=int)
        except ValueError:
            return "malformed"
        return "parsed" if isinstance(parsed, dict) else "not_object"

    assert evaluate_column_function(spark, json_text.json_status, texts) == {
        value: get_expected_status(value) for value in texts
    }
    for schema in ("c struct<x:int>", "a array<struct<b:int>>"):
        parsed = evaluate_column_function(
            spark, partial(json_text.parse_object, schema=schema), texts
        )
        assert {v for v in texts if parsed[v]} == {
            v for v in texts if get_expected_status(v) == "parsed"
        }
    assert evaluate_column_function(spark, json_text.is_json_object, [None]) == {
        None: False
    }


def test_single_line_preserves_json_values(spark):
    pretty_json = '{\r\n  "a": "two\\nlines  here",\n\t"b": [\n    1.50\n  ]\n}\n'
    assert evaluate_column_function(spark, json_text.single_line, [pretty_json]) == {
        pretty_json: '{"a": "two\\nlines  here","b": [1.50]}'
    }


@pytest.mark.parametrize(
    "function, expected",
    [
        (
            text.subnet,
            {
                "192.0.2.255": "192.0.2.0/24",
                "0.0.0.0": "0.0.0.0/24",
                "192.0.2.256": None,
                "1.2.3": None,
                "01.2.3.4": None,
                " 1.2.3.4": None,
                "1.2.3.4\n": None,
                "::1": None,
                "١.2.3.4": None,
            },
        ),
        (
            text.route,
            {
                "/a/12/34/b5?x=/6": "/a/{id}/{id}/b5",
                "7//8#9?": "{id}//{id}",
                "/1\n": "/1\n",
                "": "",
                None: None,
            },
        ),
        (
            text.message_template,
            {" row 12 of 3.5\t \nmore 7": "row # of #.#\t", "\nx": "", "٣": "٣"},
        ),
        (
            text.release_order,
            {
                "4.10.0": [4, 10, 0],
                "4.01.0": None,
                "4.1": None,
                "1.2.3000000000": None,
            },
        ),
        (paths.is_hidden, {"_a": True, "x/.a": True, "_x/a": False, "a_": False}),
        (
            paths.is_top_level_json,
            {"a.json": True, ".json": True, "a.JSON": False, "x/a.json": False},
        ),
        (
            lambda key: paths.folder_at_depth(key, 2),
            {"a/b/c/d": "b", "a/b": None, "a//c": "", "a": None},
        ),
        (
            lambda header: text.resolve_client_ip(header, F.lit("peer")),
            {
                " a , b": "a",
                "unknown, b": "peer",
                "Unknown": "Unknown",
                " ,b": "peer",
                None: "peer",
            },
        ),
    ],
)
def test_text_and_path_functions_return_expected_values(spark, function, expected):
    assert evaluate_column_function(spark, function, expected) == expected


def test_storable_name_replaces_only_invalid_file_names(spark):
    storable_names = evaluate_column_function(
        spark, paths.storable_name, ["a b.json", "..", "", "a/b", "x" * 256, "a\0"]
    )
    assert storable_names.pop("a b.json") == "a b.json"
    assert {len(name) for name in storable_names.values()} == {64}


def test_prune_schema_handles_structs_arrays_maps_and_unknown_fields():
    pruned_schema = schemas.prune_schema(
        schemas.REPORT_SCHEMA,
        "Error.StackTrace.LineNumber",
        "Error.InnerError.Message",
        "Request.Data.X",
        "New",
    )
    assert pruned_schema.simpleString() == (
        "struct<Error:struct<StackTrace:array<struct<LineNumber:bigint>>,"
        "InnerError:struct<Message:string>>,Request:struct<Data:map<string,string>>,New:string>"
    )
