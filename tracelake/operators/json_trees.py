"""Operators for JSON documents of unknown schema and depth, which no fixed Spark type can describe.

Documents are expanded level by level in the JVM. Spark's parsers fail beyond 1,000 nesting levels,
so only the documents they reject fall back to Python.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.columns import evaluate_once, bind_once
from tracelake.functions.json_text import (
    NUMBER_TAG,
    STRING_TAG,
    is_json_object,
    is_within_nesting_depth,
    parse_validated_json,
    tag_json_scalars,
)
from tracelake.scratch import store, store_measured
from tracelake.session import task_slots

# Pickle this module's helpers by value with the UDFs, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Values of the `detail` column for cases that `kind` does not capture: an empty container, an
# integer that would lose precision as a double, and an integer that overflows 64 bits.
EMPTY, WIDE, HUGE = "empty", "wide", "huge"

_LEVELS_PER_JOB = 4
_REFUSED, _POSTPONED = "refused", "postponed"

# Documents within these limits can be fully expanded in one query plan, with no Python fallback.
_SMALL_LEVELS, _SMALL_BYTES = 6, 16 << 10
_TEXT_BYTES_PER_TASK = 4 << 20


def flatten_json_values(
    documents: DataFrame,
    *group_cols: str,
    exact: bool = False,
    partitioned: bool = False,
) -> DataFrame:
    """Flatten the JSON objects in ``content`` to ``(*group_cols, steps, kind, detail, count)``.

    ``steps`` is the path to a nested value. Each segment is a key prefixed with :data:`STRING_TAG`,
    or an empty string for an array element. For duplicate keys, the last value is used. With
    ``exact``, an array element's segment is its index, and a scalar's ``detail`` is its value in
    canonical form.

    With ``partitioned``, the result is partitioned by ``group_cols``, for callers that go on to sum
    the counts by keys that include those columns. Small documents are then expanded only after
    that shuffle, so their many values are neither materialized nor shuffled.
    """
    null_string = F.lit(None).cast("string")
    tagged = tag_json_scalars(F.btrim("content", F.lit(" \t\r\n")), keep_strings=exact)
    # A null `kind` marks an unexpanded container, whose `detail` holds its JSON text.
    df = documents.select(
        *group_cols,
        F.array().cast("array<string>").alias("steps"),
        null_string.alias("kind"),
        evaluate_once(tagged).alias("detail"),
        F.lit(1).alias("count"),
    )
    kind = F.col("kind")
    text = F.col("detail")
    result_dfs = []
    total_bytes = 0
    if partitioned:
        is_small = (F.octet_length(text) <= _SMALL_BYTES) & is_within_nesting_depth(
            text, _SMALL_LEVELS
        )
        df = df.withColumn("kind", F.when(is_small, _POSTPONED))
    while True:
        for _ in range(_LEVELS_PER_JOB):
            df = _expand_containers(df, group_cols, exact)
        stored_df, metrics = store_measured(
            df.groupBy(*group_cols, "steps", "kind", "detail").agg(
                F.sum("count").alias("count")
            ),
            closed=F.count_if(kind.isNull()),
            refused=F.count_if(kind == _REFUSED),
            size=F.sum(F.octet_length(F.concat_ws("", "steps", text))),
        )
        result_dfs.append(stored_df.filter(kind != _REFUSED))
        df = stored_df.filter(kind.isNull())
        total_bytes = total_bytes + (metrics["size"] or 0)
        if metrics["refused"]:
            df = df.unionByName(
                _expand_containers_in_python(
                    stored_df.filter(kind == _REFUSED), group_cols, exact
                )
            )
        elif not metrics["closed"]:
            break

    df = reduce(DataFrame.union, result_dfs)
    if partitioned:
        num_partitions = max(
            task_slots(df.sparkSession), math.ceil(total_bytes / _TEXT_BYTES_PER_TASK)
        )
        df = df.repartition(num_partitions, *group_cols).withColumn(
            "kind", F.nullif(kind, F.lit(_POSTPONED))
        )
        for _ in range(_SMALL_LEVELS):
            df = _expand_containers(df, group_cols, exact)
    return df.filter(F.size("steps") > 0)


def _expand_containers(
    df: DataFrame, group_cols: tuple[str, ...], exact: bool
) -> DataFrame:
    """Return each input row, plus one row per member of each unexpanded container.

    Spark interprets higher-order array functions instead of generating code for them, so members
    are exploded into rows before further processing.
    """
    steps, kind, text, member = map(F.col, ("steps", "kind", "detail", "_member"))

    def deduplicate_keys(entries: Column) -> Column:
        return bind_once(
            F.reverse(entries["key"]),
            lambda keys: F.when(
                F.size(F.array_distinct(keys)) < F.size(keys),
                F.filter(
                    entries,
                    lambda e, i: F.array_position(keys, e["key"]) == F.size(keys) - i,
                ),
            ).otherwise(entries),
        )

    entries = bind_once(
        F.map_entries(parse_validated_json(text, "map<string, string>")),
        deduplicate_keys,
    )
    empty_keys = F.array().cast("array<string>").alias("key")
    elements = F.arrays_zip(
        empty_keys, parse_validated_json(text, "array<string>").alias("value")
    )
    is_object = text.startswith("{")
    members = F.col("_members")
    parsed_df = df.withColumn(
        "_members",
        F.when(kind.isNull(), F.when(is_object, entries).otherwise(elements)),
    )

    container_kind = (
        F.when(members.isNull(), _REFUSED).when(is_object, "struct").otherwise("array")
    )
    # Append a null member so that the parent value keeps its own row after the explode.
    exploded_df = parsed_df.select(
        *group_cols,
        steps,
        F.coalesce(kind, container_kind).alias("kind"),
        F.when(members.isNull(), text)
        .when(F.size(members) == 0, EMPTY)
        .alias("detail"),
        "count",
        members,
    ).select(
        "*",
        F.posexplode_outer(F.array_append(members, None)).alias("_index", "_member"),
    )

    segment = F.coalesce(
        member["key"], F.col("_index").cast("string") if exact else F.lit("")
    )
    child = _classify_value(F.array_append(steps, segment), member["value"], exact)
    columns = (
        F.when(member.isNull(), F.col(name)).otherwise(child[name]).alias(name)
        for name in ("steps", "kind", "detail")
    )
    return exploded_df.select(*group_cols, *columns, "count")


def _make_value_struct(steps: Column, kind: Column, detail: Column) -> Column:
    return F.struct(steps.alias("steps"), kind.alias("kind"), detail.alias("detail"))


def _classify_value(steps: Column, text: Column, exact: bool) -> Column:
    is_number = text.startswith(NUMBER_TAG)
    literal = F.substr(text, F.lit(2))
    is_integer = is_number & ~text.rlike("[.eE]")
    kind = (
        F.when(text.isNull(), "null")
        .when(text.startswith(STRING_TAG), "string")
        .when(is_integer, "bigint")
        .when(is_number, "double")
        .when(text.isin("true", "false"), "boolean")
    )
    if exact:
        return _make_value_struct(
            steps, kind, F.when(is_number, _normalize_number(literal)).otherwise(text)
        )
    fits_in_double = literal.try_cast("long").between(-(2**53), 2**53)
    size_class = F.when(fits_in_double.isNull(), HUGE).when(~fits_in_double, WIDE)
    is_container = text.startswith("{") | text.startswith("[")
    return _make_value_struct(
        steps, kind, F.when(is_container, text).when(is_integer, size_class)
    )


def _normalize_number(literal: Column) -> Column:
    """Normalize a number of any length to its sign, significant digits and base-10 exponent."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(literal, r"^(-?)(\d+)\.?(\d*)[eE]?(.*)", group)
        for group in range(1, 5)
    )
    digits = F.concat(integer_part, fraction)
    zero = F.lit("0")
    shift = F.length(integer_part) - F.length(F.rtrim(digits, zero))
    power = F.coalesce(exponent.try_cast("decimal(37)"), F.lit(0)) + shift
    significand = F.btrim(digits, zero)
    return F.when(significand == "", zero).otherwise(
        F.concat_ws(" ", sign, significand, power)
    )


def _expand_containers_in_python(
    df: DataFrame, group_cols: tuple[str, ...], exact: bool
) -> DataFrame:
    def flatten_document(text: str) -> list[dict]:
        records = []
        stack = [([], _parse_deeply_nested_json(text))]
        while stack:
            steps, value = stack.pop()
            if isinstance(value, (dict, list)):
                kind = "struct" if isinstance(value, dict) else "array"
                records.append(
                    {"below": steps, "own_kind": kind, "text": None if value else EMPTY}
                )
                elements = (
                    (str(i) if exact else "", element)
                    for i, element in enumerate(value)
                )
                members = value.items() if kind == "struct" else elements
                stack += (
                    ([*steps, _to_utf8_bytes(segment)], member)
                    for segment, member in members
                )
            else:
                records.append({"below": steps, "text": _to_utf8_bytes(value)})
        return records

    def flatten_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields = {
            "below": pa.list_(pa.string()),
            "own_kind": pa.string(),
            "text": pa.string(),
        }
        # Yield one document at a time: each value carries its full path, so a few kilobytes of
        # deeply nested JSON expand to megabytes.
        for text in chain.from_iterable(batches):
            yield pa.array(
                [flatten_document(text.as_py())], pa.list_(pa.struct(fields))
            )

    fields_ddl = "below array<string>, own_kind string, text string"
    flatten_udf = F.arrow_udf(flatten_batches, f"array<struct<{fields_ddl}>>")
    steps = F.concat("steps", "below")
    kind = F.col("own_kind")
    text = F.col("text")
    row = F.when(kind.isNull(), _classify_value(steps, text, exact)).otherwise(
        _make_value_struct(steps, kind, text)
    )
    expanded_df = df.select(
        *group_cols, "steps", "count", F.inline(flatten_udf("detail"))
    )
    return expanded_df.select(*group_cols, F.inline(F.array(row)), "count")


def field_path(steps: Column) -> Column:
    """Format path segments as a dotted field path, with ``[]`` for array elements."""
    parts = F.transform(
        steps,
        lambda segment: F.when(segment == "", "[]").otherwise(
            F.concat(F.lit("."), F.substr(segment, F.lit(2)))
        ),
    )
    return F.substr(F.concat_ws("", parts), F.lit(2))


def discover_schema(documents: DataFrame) -> DataFrame:
    """Infer the merged schema of the JSON objects in ``content`` as ``(field_path, field_type)``.

    Fields with conflicting types or only nulls fall back to ``string``, as do the elements of
    arrays that are always empty, and their descendants are omitted. Content that is not a JSON
    object is ignored. The schema is returned as a DataFrame, so it can be arbitrarily large.
    """
    values_df = flatten_json_values(documents.filter(is_json_object(F.col("content"))))
    empty_arrays = values_df.filter(
        (F.col("kind") == "array") & (F.col("detail") == EMPTY)
    )
    observed_types = values_df.select(
        "steps", F.nullif("kind", F.lit("null")).alias("kind")
    ).union(empty_arrays.select(F.array_append("steps", ""), F.lit(None)))
    kinds = F.array_sort(F.collect_set("kind"))
    field_type = (
        F.when(F.size(kinds) == 1, F.get(kinds, 0))
        .when(kinds == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    fields_df = store(
        observed_types.groupBy(field_path(F.col("steps")).alias("field_path")).agg(
            field_type.alias("field_type"), F.min("steps").alias("steps")
        )
    )
    string_fields = fields_df.filter(F.col("field_type") == "string").select(
        F.col("field_path").alias("parent")
    )
    ancestors = F.transform(
        "steps", lambda _, i: F.when(i > 0, field_path(F.slice("steps", 1, i)))
    )
    string_descendants = fields_df.select(
        "field_path", F.explode(ancestors).alias("parent")
    ).join(string_fields, "parent", "left_semi")
    return fields_df.drop("steps").join(string_descendants, "field_path", "left_anti")


def profile_fields(files: DataFrame) -> DataFrame:
    """Profile the value types of each field across the files that contain a single JSON object.

    Returns one row per field and type with its ``value_count`` and ``file_count``.
    ``example_path`` is the first matching file in path order.
    """
    values_df = flatten_json_values(
        files.filter(is_json_object(F.col("content"))), "path", partitioned=True
    )
    field_cols = [
        field_path(F.col("steps")).alias("field_path"),
        F.col("kind").alias("value_type"),
    ]
    return (
        values_df.groupBy(*field_cols, "path")
        .agg(F.sum("count").alias("count"))
        .groupBy("field_path", "value_type")
        .agg(
            F.sum("count").alias("value_count"),
            F.count("*").alias("file_count"),
            F.min("path").alias("example_path"),
        )
    )


def find_differing_keys(pairs: DataFrame, *id_cols: str) -> DataFrame:
    """Return ``(*id_cols, keys)``: the sorted top-level keys where ``old`` and ``new`` differ.

    Key order, whitespace and escaping are ignored, numbers are compared by exact value, and a
    missing top-level key is treated as null. Pairs of equal JSON objects produce no row.
    """
    unpivoted_df = pairs.select(
        *id_cols, F.posexplode(F.array("old", "new")).alias("side", "content")
    )
    return (
        flatten_json_values(unpivoted_df, *id_cols, "side", exact=True)
        .filter((F.size("steps") > 1) | (F.col("kind") != "null"))
        .groupBy(*id_cols, "steps", "kind", "detail")
        .count()
        .filter(F.col("count") == 1)
        .groupBy(*id_cols)
        .agg(
            F.sort_array(F.collect_set(F.substr(F.col("steps")[0], F.lit(2)))).alias(
                "keys"
            )
        )
    )


def with_innermost_object(df: DataFrame, nested_key: str, *fields: str) -> DataFrame:
    """Follow ``nested_key`` to the innermost object of the JSON column of the same name.

    The column is replaced by a struct of ``depth``, the number of objects traversed, and the
    innermost object's ``fields`` as strings. It is null if the input is not a single JSON object.
    Any nesting depth is supported.
    """

    def descend(acc: Column, _: Column) -> Column:
        child = F.try_variant_get(acc["last"], f"$.{nested_key}", "variant")
        next_acc = F.struct((acc["depth"] + 1).alias("depth"), child.alias("last"))
        return F.when(child.try_cast("struct<>").isNotNull(), next_acc).otherwise(acc)

    def extract_fields(acc: Column) -> Column:
        values = (
            F.try_variant_get(acc["last"], f"$.{key}", "string").alias(key)
            for key in fields
        )
        return F.struct(
            F.when(acc["last"].isNotNull(), acc["depth"]).alias("depth"), *values
        )

    text = F.col(nested_key)
    initial = F.struct(F.lit(1).alias("depth"), F.try_parse_json(text).alias("last"))
    iterations = F.array_repeat(F.lit(0), F.regexp_count(text, F.lit(r"\{")))
    innermost = F.when(
        is_json_object(text), F.aggregate(iterations, initial, descend, extract_fields)
    )
    needs_fallback = F.col("_end").isNotNull() & F.col("_end.depth").isNull()
    stored_df, metrics = store_measured(
        df.withColumn("_end", evaluate_once(innermost)).withColumn(
            nested_key, F.when(needs_fallback, text)
        ),
        refused=F.count(nested_key),
    )
    result_df = stored_df.filter(text.isNull()).withColumn(nested_key, F.col("_end"))
    if metrics["refused"]:
        fallback = _innermost_object_via_udf(nested_key, fields)
        result_df = result_df.union(
            stored_df.filter(text.isNotNull()).withColumn(nested_key, fallback)
        )
    return result_df.drop("_end")


def _innermost_object_via_udf(nested_key: str, fields: tuple[str, ...]) -> Column:
    def find_innermost(text: str) -> tuple:
        depth, node = 1, _parse_deeply_nested_json(text)
        while isinstance(node.get(nested_key), dict):
            depth, node = depth + 1, node[nested_key]
        return depth, *(_to_utf8_bytes(node.get(key)) for key in fields)

    def process_batch(batch: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"depth": pa.int32()} | dict.fromkeys(fields, pa.string())
        )
        return pa.array(map(find_innermost, batch.to_pylist()), result_type)

    return F.arrow_udf(
        process_batch, ", ".join(["depth int", *(f"{key} string" for key in fields)])
    )(nested_key)


def _to_utf8_bytes(value: Any) -> bytes | None:
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))
    return text.encode(errors="replace")


def _parse_deeply_nested_json(text: str) -> Any:
    # Unlike the C scanner, the pure-Python scanner is bounded only by the recursion limit.
    decoder = json.JSONDecoder()
    decoder.scan_once = json.scanner.py_make_scanner(decoder)
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(original_limit + 2 * len(text))
    try:
        return decoder.decode(text)
    finally:
        sys.setrecursionlimit(original_limit)
