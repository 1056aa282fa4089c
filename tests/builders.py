"""Test data builders. All reports, accounts and addresses here are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracelake import schemas

BASE_TIME = datetime(2024, 3, 1, tzinfo=timezone.utc)


def timestamp_at(**offset: float) -> datetime:
    """Return ``BASE_TIME`` plus the given offset."""
    return BASE_TIME + timedelta(**offset)


def make_stack_frame(
    method="run", class_name="Shop", file="/srv/shop.php", line=1
) -> dict:
    return {
        "LineNumber": line,
        "ClassName": class_name,
        "FileName": file,
        "MethodName": method,
    }


def make_report_document(
    ip="192.0.2.1",
    on=BASE_TIME,
    account=None,
    table=None,
    user=None,
    error="Boom",
    stack=(),
    **extra,
) -> dict:
    """Build a raw crash report as sent by a client."""
    return {
        "Error": {
            "ClassName": error,
            "Message": "it broke",
            "StackTrace": stack and list(stack),
        },
        "Request": {
            "IpAddress": ip,
            "QueryString": [] if account is None else {"lac": account},
        },
        "UserCustomData": None if table is None else {"tableName": table},
        "User": {"Identifier": user},
        "OccurredOn": on.isoformat() if isinstance(on, datetime) else on,
        **extra,
    }


def make_staged_report(
    report_id: int, received: datetime = BASE_TIME, **fields
) -> dict:
    """Build a staging table row: a crash report with its ingestion metadata."""
    metadata = {"source_file": f"Raw/crashes/{report_id}.json", "received_at": received}
    return {"report_id": report_id, **metadata, **make_report_document(**fields)}


def make_arrow_table(rows: Iterable, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_staged_df(spark: SparkSession, reports: Iterable[dict]) -> DataFrame:
    return table(spark, reports, schemas.STAGED_REPORT_SCHEMA)


def write_folder(folder: Path, files: Mapping[str, dict | str | bytes]) -> str:
    """Write JSON documents, text or bytes as files and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        payload = (
            json.dumps(content, indent=2) if isinstance(content, dict) else content
        )
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(
            payload.encode() if isinstance(payload, str) else payload
        )
    return str(folder)


def to_local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def read_folder_files(location: str) -> dict[str, bytes]:
    folder = to_local_path(location)
    return {
        str(p.relative_to(folder)): p.read_bytes()
        for p in folder.rglob("*")
        if p.is_file()
    }


def collect_ordered(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order, with timezone-aware timestamps."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_unordered(df: DataFrame) -> Counter:
    """Collect rows as a multiset for order-independent comparison."""
    return Counter(collect_ordered(df))


def by_key(df: DataFrame) -> dict:
    """Map the first column, which must be unique, to each row's remaining values."""
    rows = collect_ordered(df)
    values_by_key = {
        key: rest[0] if len(rest) == 1 else tuple(rest) for key, *rest in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key
