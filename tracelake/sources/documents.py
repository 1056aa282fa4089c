"""Parse and validate JSON files into typed DataFrames."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from operator import getitem
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType

from tracelake import schemas
from tracelake.functions.columns import evaluate_once, bind_once
from tracelake.functions.json_text import (
    PARSED,
    is_json_object,
    json_status,
    parse_validated_json,
    parse_object,
    quote_json_numbers,
)
from tracelake.functions.paths import is_hidden
from tracelake.operators.json_trees import profile_fields
from tracelake.scratch import store
from tracelake.sources.files import (
    FolderLike,
    filter_data_files,
    open_export,
    read_paths,
)
from tracelake.sources.inference import infer_schema, parse_inferred
from tracelake.sources.storage import to_uri

_STRING_MAP = MapType(StringType(), StringType())


class TolerantScanResult(NamedTuple):
    """The parsed documents and rejected files from a scan."""

    parsed: DataFrame
    rejected: DataFrame


def parse_documents(
    files: DataFrame,
    schema: StructType = schemas.REPORT_SCHEMA,
    passthrough_cols: Sequence[str] = ("path",),
) -> DataFrame:
    """Return ``passthrough_cols`` and the ``schema`` fields per file; fields are null if it is invalid."""
    return _with_parsed_document(files, schema).select(*passthrough_cols, "document.*")


def validate_documents(
    files: DataFrame, schema: StructType = schemas.REPORT_SCHEMA
) -> DataFrame:
    """Add each file's JSON parse ``status`` and, where that is ``parsed``, its ``document``."""
    status = json_status(F.col("content"), is_object=F.isnotnull("document"))
    return _with_parsed_document(files, schema).withColumn(
        "status", evaluate_once(status)
    )


def _with_parsed_document(files: DataFrame, schema: StructType) -> DataFrame:
    content = F.col("content")
    document = _preserve_number_literals(parse_object(content, schema), content, schema)
    parsed_df = files.withColumn("document", evaluate_once(document))
    stack_type = schemas.get_field_type(schema, "Error.StackTrace")
    if stack_type is None:
        return parsed_df
    # The fast parser nulls the whole array if any element is not an object, such as a frame written
    # as []. The slower variant parser does not, so it reparses the few reports with a null stack.
    fallback_stack = F.try_variant_get(
        F.try_parse_json(content), "$.Error.StackTrace", stack_type.simpleString()
    )
    stack = F.coalesce("document.Error.StackTrace", fallback_stack)
    return parsed_df.withColumn(
        "document", F.col("document").withField("Error.StackTrace", stack)
    )


def _preserve_number_literals(
    document: Column, content: Column, schema: StructType
) -> Column:
    """Restore float literals that the parser reformats in string maps, reparsing the few affected documents."""
    map_paths = list(_find_string_map_paths(schema))
    if not map_paths:
        return document

    def get_field(struct: Column, path: str) -> Column:
        return reduce(getitem, path.split("."), struct)

    def is_float(value: Column) -> Column:
        return value.rlike(r"^-?\d+\.\d+(E-?\d+)?$")

    def restore_literals(parsed: Column, literals: Column) -> Column:
        def restore_map(path: str) -> Column:
            return F.transform_values(
                get_field(parsed, path),
                lambda key, value: F.when(
                    is_float(value), get_field(literals, path)[key]
                ).otherwise(value),
            )

        return reduce(
            lambda acc, path: acc.withField(path, restore_map(path)), map_paths, parsed
        )

    def restore_if_needed(parsed: Column) -> Column:
        float_checks = (
            F.exists(F.map_values(get_field(parsed, path)), is_float)
            for path in map_paths
        )
        needs_reparse = F.array_contains(F.array(*float_checks), True) & content.rlike(
            r'"\s*:\s*-?\d+[.eE]'
        )
        literals = parse_validated_json(
            quote_json_numbers(content), schemas.prune_schema(schema, *map_paths)
        )
        return F.when(
            needs_reparse, bind_once(literals, partial(restore_literals, parsed))
        ).otherwise(parsed)

    return bind_once(document, restore_if_needed)


def _find_string_map_paths(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        if field.dataType == _STRING_MAP:
            yield prefix + field.name
        elif isinstance(field.dataType, StructType):
            yield from _find_string_map_paths(field.dataType, f"{prefix}{field.name}.")


def filter_valid_documents(files: DataFrame) -> DataFrame:
    """Return the rows whose ``content`` is a single JSON object."""
    return nullify_invalid_documents(files).dropna(subset="content")


def nullify_invalid_documents(files: DataFrame) -> DataFrame:
    """Set ``content`` to null where it is not a single JSON object."""
    content = F.col("content")
    return files.withColumn(
        "content", evaluate_once(F.when(is_json_object(content), content))
    )


def filter_invalid_documents(files: DataFrame) -> DataFrame:
    """Return the rows whose ``content`` is not a single JSON object, replacing it with a ``reason``."""
    reason = evaluate_once(json_status(F.col("content")))
    return (
        files.withColumn("reason", reason)
        .filter(F.col("reason") != PARSED)
        .drop("content")
    )


def scan_json_documents(
    spark: SparkSession,
    source: FolderLike | list[str],
    schema: StructType | None = schemas.REPORT_SCHEMA,
) -> DataFrame:
    """Read an export or a list of files, each holding one JSON document in any layout.

    Empty and hidden files are skipped. Any other invalid file yields a row of nulls, so that row
    counts equal file counts. With ``schema=None`` the schema is inferred in an extra pass.
    """
    files = (
        read_paths(spark, source)
        if isinstance(source, list)
        else open_export(spark, source)
    )
    files = filter_data_files(files)
    return parse_documents(files, schema or infer_schema(filter_valid_documents(files)))


def scan_json_tolerant(
    files: DataFrame, schema: StructType = schemas.REPORT_SCHEMA
) -> TolerantScanResult:
    """Split a file set into parsed documents and the ``(path, reason)`` of each rejected file."""
    validated_df = store(
        validate_documents(files, schema).select("path", "status", "document")
    )
    is_parsed = F.col("status") == PARSED
    return TolerantScanResult(
        validated_df.filter(is_parsed).select("path", "document.*"),
        validated_df.filter(~is_parsed).select("path", F.col("status").alias("reason")),
    )


def scan_json_lines(
    spark: SparkSession, folder: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a folder of JSON Lines files, inferring the schema if none is given."""
    if schema:
        return spark.read.json(to_uri(folder), schema=schema)
    lines = spark.read.text(to_uri(folder)).filter(F.col("value").rlike(r"\S"))
    documents = nullify_invalid_documents(lines.select(F.col("value").alias("content")))
    document = parse_inferred(F.col("content"), infer_schema(documents))
    return documents.select(F.inline(F.array(document)))


def profile_json_folder(spark: SparkSession, folder: FolderLike) -> DataFrame:
    """Profile the types of each field in the JSON objects under ``folder``, skipping hidden files."""
    return profile_fields(open_export(spark, folder).filter(~is_hidden(F.col("path"))))
