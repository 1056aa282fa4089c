"""Explicit schema definitions.

Schema inference for crash reports is opt-in: it costs a second pass over every file and turns
each new header or query parameter into a new column. These schemas model objects with arbitrary
keys as maps, and keep values of unknown or recursive structure as JSON strings.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_STRING = StringType()
_STRING_MAP = MapType(_STRING, _STRING)
_USER_SCHEMA = _struct(
    Identifier=_STRING,
    FirstName=_STRING,
    FullName=_STRING,
    Email=_STRING,
    IsAnonymous=BooleanType(),
    par4=_STRING,
)

STACK_TRACE_SCHEMA = ArrayType(
    _struct(
        LineNumber=LongType(), ClassName=_STRING, FileName=_STRING, MethodName=_STRING
    )
)

REPORT_SCHEMA = _struct(
    Error=_struct(
        Message=_STRING,
        ClassName=_STRING,
        FileName=_STRING,
        StackTrace=STACK_TRACE_SCHEMA,
        Data=_STRING,
        InnerError=_STRING,
    ),
    MachineName=_STRING,
    Request=_struct(
        HostName=_STRING,
        Url=_STRING,
        HttpMethod=_STRING,
        IpAddress=_STRING,
        QueryString=_STRING_MAP,
        Headers=_STRING_MAP,
        Data=_STRING_MAP,
        Form=_STRING,
        RawData=_STRING,
    ),
    Environment=_struct(UtcOffset=DoubleType()),
    Client=_struct(Name=_STRING, Version=_STRING, ClientUrl=_STRING),
    Version=_STRING,
    Tags=ArrayType(_STRING),
    UserCustomData=_STRING_MAP,
    User=_USER_SCHEMA,
    Context=_USER_SCHEMA,
    GroupingKey=_STRING,
    OccurredOn=_STRING,
)

# A report in a shared staging table. Rows with the same report_id are duplicates.
STAGED_REPORT_SCHEMA = StructType(
    _struct(
        report_id=LongType(), source_file=_STRING, received_at=TimestampType()
    ).fields
    + REPORT_SCHEMA.fields
)

REPORT_WITH_PATH_SCHEMA = StructType(
    _struct(path=_STRING).fields + REPORT_SCHEMA.fields
)

# A folder represented as a table: one row per file, with its path relative to the folder.
FILE_SET_SCHEMA = _struct(path=_STRING, modified_at=TimestampType(), content=_STRING)
LISTING_SCHEMA = _struct(
    path=_STRING, size_bytes=LongType(), modified_at=TimestampType()
)

STORE_LISTING_SCHEMA = _struct(
    object_key=_STRING, size_bytes=LongType(), modified_at=TimestampType()
)
INDEX_START_SCHEMA = _struct(start_id=LongType(), collection_name=_STRING, url=_STRING)
INDEX_PAGE_SCHEMA = _struct(page_id=LongType(), collection_name=_STRING, body=_STRING)
RESPONSE_SCHEMA = _struct(url=_STRING, status_code=IntegerType(), body=_STRING)
HARVESTED_FILE_SCHEMA = _struct(
    file_name=_STRING,
    harvest_no=IntegerType(),
    fetched_at=TimestampType(),
    content=_STRING,
)


def prune_schema(schema: StructType, *paths: str) -> StructType:
    """Return the minimal schema that contains the dotted ``paths``.

    A parser given this schema skips all other fields. A path that is missing from ``schema``, or
    that points into a field stored as a JSON string, is read as a string.
    """
    return _prune_type(schema, [path.split(".") for path in paths])


def _prune_type(data_type: DataType, paths: list[list[str]]) -> DataType:
    if [] in paths or isinstance(data_type, MapType):
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_type(data_type.elementType, paths))
    field_types = (
        {f.name: f.dataType for f in data_type}
        if isinstance(data_type, StructType)
        else {}
    )
    subpaths: dict[str, list[list[str]]] = {}
    for head, *rest in paths:
        subpaths.setdefault(head, []).append(rest)
    return _struct(
        **{
            key: _prune_type(field_types.get(key, _STRING), rest)
            for key, rest in subpaths.items()
        }
    )


def get_field_type(schema: StructType, path: str) -> DataType | None:
    """Return the type of the struct field at a dotted path, or ``None`` if it is not in ``schema``."""
    current_type: DataType = schema
    for name in path.split("."):
        if not isinstance(current_type, StructType) or name not in current_type.names:
            return None
        current_type = current_type[name].dataType
    return current_type
