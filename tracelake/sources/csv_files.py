"""CSV reading and writing with lossless round trips.

Spark's defaults trim values, conflate null with the empty string and break on embedded newlines.
These functions use RFC 4180 quoting, writing null as an empty field and the empty string as ``""``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, NullType, StructType, VariantType

from tracelake.sources.storage import Folder, to_uri

_DIALECT = {"quote": '"', "escape": '"', "lineSep": "\n"}
_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_PRESERVE_WHITESPACE = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Single-column files need an explicit null marker, because readers skip blank lines.
_SINGLE_COLUMN_NULL_VALUE = r"\N"
_MERGED_FILE_NAME = "report.csv"


def write_options(column_count: int) -> dict[str, str]:
    """Return the CSV writer options for records with ``column_count`` columns."""
    return (
        _DIALECT
        | _TIMESTAMP_FORMATS
        | _PRESERVE_WHITESPACE
        | {"nullValue": _SINGLE_COLUMN_NULL_VALUE * (column_count == 1)}
    )


def read_options(column_count: int) -> dict[str, str]:
    """Return the CSV reader options that match :func:`write_options`."""
    # The reader substitutes nullValue for unquoted empty fields, then nulls any value equal to it.
    # A sentinel that cannot occur in the data therefore nulls those fields and preserves "".
    null_value = _SINGLE_COLUMN_NULL_VALUE if column_count == 1 else uuid.uuid4().hex
    return (
        _DIALECT
        | _TIMESTAMP_FORMATS
        | _PRESERVE_WHITESPACE
        | {"nullValue": null_value, "multiLine": "true"}
    )


def _flatten_for_csv(df: DataFrame) -> DataFrame:
    """Serialize nested columns to JSON and append ``_`` to duplicate column names."""
    columns = {}
    for i, field in enumerate(df.schema):
        name, value = field.name, F.col(f"_{i}")
        while name.lower() in columns:
            name += "_"
        if isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
            value = F.to_json(value, {"ignoreNullFields": "false"})
        elif isinstance(field.dataType, NullType):
            value = value.cast("string")
        columns[name.lower()] = value.alias(name)
    return df.toDF(*(f"_{i}" for i in range(len(columns)))).select(*columns.values())


def export_csv_report(
    report: DataFrame, folder: str, single_file: bool = True
) -> DataFrame:
    """Overwrite ``folder`` with the report as CSV, with a header and in row order, and read it back.

    The report is computed, sorted and formatted in parallel. Multiple part files are then
    concatenated by a byte copy; pass ``single_file=False`` to skip this for very large results.
    """
    spark, folder, flat_df = (
        report.sparkSession,
        to_uri(folder),
        _flatten_for_csv(report),
    )
    flat_df.write.options(**write_options(len(flat_df.columns))).csv(
        folder, mode="overwrite", header=True, compression="none"
    )
    part_files = sorted(
        (
            entry.path
            for entry in Folder(folder).entries()
            if entry.path.startswith("part-")
        ),
        key=lambda name: (int(name.split("-")[1]), name),
    )
    if single_file and len(part_files) > 1:
        _concatenate_part_files(
            spark,
            folder,
            part_files,
            header_lines=1 + "".join(flat_df.columns).count("\n"),
        )
    return read_csv_report(spark, folder, flat_df.schema)


def read_csv_report(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read an exported CSV report in file order."""
    return spark.read.options(**read_options(len(schema))).csv(
        to_uri(folder), schema, header=True
    )


def _concatenate_part_files(
    spark: SparkSession, folder: str, part_files: list[str], header_lines: int
) -> None:
    """Stream the part files into a single file on an executor, then delete them."""

    def concatenate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage = Folder(folder)

        def read_without_header(part_file: str) -> Iterator[bytes]:
            chunks = storage.read_pieces(part_file)
            yield next(chunks).split(b"\n", header_lines)[-1]
            yield from chunks

        first, *rest = part_files
        storage.write_pieces(
            _MERGED_FILE_NAME,
            chain(storage.read_pieces(first), *map(read_without_header, rest)),
        )
        yield from batches

    spark.range(1, numPartitions=1).mapInArrow(concatenate, "id long").first()
    output_folder = Folder(folder)
    output_folder.each(output_folder.remove, part_files)
