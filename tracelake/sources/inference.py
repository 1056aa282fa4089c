"""Lossless JSON schema inference: a document's parsed values never depend on other documents.

A key gets a concrete type only if that type represents all its values exactly. Otherwise it is
inferred as a variant, which :func:`coerce_to_type` converts row by row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tracelake.functions.columns import bind_once
from tracelake.functions.json_text import parse_validated_json
from tracelake.operators.json_trees import EMPTY, WIDE, flatten_json_values

# Placeholder field for documents with no keys, because Parquet cannot store an empty struct.
EMPTY_STRUCT_PLACEHOLDER = "_no_keys"

# Value kinds and the type that represents them losslessly. All-null keys get the first type.
_SCALAR_TYPES = (
    ({"string"}, StringType()),
    ({"boolean"}, BooleanType()),
    ({"bigint", WIDE}, LongType()),
    ({"bigint", "double"}, DoubleType()),
)

# The variant types that can be coerced to each scalar type.
_VARIANT_TYPES = {
    "long": "BIGINT",
    "double": "BIGINT|DECIMAL|DOUBLE",
    "boolean": "BOOLEAN",
}


def infer_schema(documents: DataFrame) -> StructType:
    """Infer the merged schema of the JSON objects in ``content``, keeping all keys at any depth."""
    kinds_by_path = defaultdict(set)
    children_by_path = defaultdict(set)
    values_df = flatten_json_values(documents.filter(F.col("content").isNotNull()))
    for path, kind, detail in values_df.drop("count").distinct().collect():
        kinds_by_path[tuple(path)] |= {kind, detail} - {"null", None}
        children_by_path[tuple(path[:-1])].add(path[-1])

    def infer_fields(path: tuple[str, ...]) -> list[StructField]:
        return [
            StructField(child[1:], infer_type((*path, child)))
            for child in sorted(children_by_path[path])
        ]

    def infer_type(path: tuple[str, ...]) -> DataType:
        kinds = kinds_by_path[path] - {EMPTY}
        # In a struct column, {} would be indistinguishable from an object with only null values.
        if (
            kinds == {"struct"}
            and children_by_path[path]
            and (len(path) > 1 or EMPTY not in kinds_by_path[path])
        ):
            return StructType(infer_fields(path))
        if kinds == {"array"}:
            return ArrayType(infer_type((*path, "")))
        for supported_kinds, data_type in _SCALAR_TYPES:
            if kinds <= supported_kinds:
                return data_type
        return VariantType()

    return StructType(
        infer_fields(()) or [StructField(EMPTY_STRUCT_PLACEHOLDER, StringType())]
    )


def parse_inferred(
    text: Column, schema: StructType, reserved: Iterable[str] = ()
) -> Column:
    """Parse a JSON object into a table-compatible struct; see :func:`disambiguate_field_names`."""

    def normalize_variant_nulls(document: Column) -> Column:
        values = (
            (
                F.when(~F.is_variant_null(document[f.name]), document[f.name])
                if isinstance(f.dataType, VariantType)
                else document[f.name]
            )
            for f in table_schema
        )
        return F.when(document.isNotNull(), F.struct(*values))

    table_schema = disambiguate_field_names(schema, reserved)
    return bind_once(
        parse_validated_json(text, schema).cast(table_schema), normalize_variant_nulls
    ).cast(table_schema)


def disambiguate_field_names(
    data_type: DataType, reserved: Iterable[str] = ()
) -> DataType:
    """Append ``_`` to field names that are reserved or differ from another only in case.

    Table column names are case-insensitive. The original key is kept in the field's metadata.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(disambiguate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    original_names = {name.lower() for name in data_type.names}
    used_names = set(reserved)
    renamed = StructType()
    for field in data_type:
        name = field.name
        while name.lower() in used_names or (
            name != field.name and name.lower() in original_names
        ):
            name += "_"
        used_names.add(name.lower())
        metadata = {} if name == field.name else {"key": field.name}
        renamed.add(name, disambiguate_field_names(field.dataType), metadata=metadata)
    return renamed


def key_of(field: StructField) -> str:
    """Return the original JSON key of a field in an inferred schema."""
    return field.metadata.get("key", field.name)


def coerce_to_type(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Coerce ``value`` from its inferred ``source_type`` to ``target_type``.

    Incompatible parts become null. Unlike a cast, this matches struct fields by key. Any type can
    be coerced to a string.
    """
    if source_type == target_type:
        return value
    if isinstance(source_type, VariantType):
        return _coerce_variant(value, target_type)
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        source_fields = {key_of(field): field for field in source_type}
        fields = (
            (
                coerce_to_type(
                    value[source_fields[f.name].name],
                    source_fields[f.name].dataType,
                    f.dataType,
                )
                if f.name in source_fields
                else F.lit(None)
            )
            for f in target_type
        )
        return F.when(value.isNotNull(), F.struct(*fields)).cast(target_type)
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        element_types = (source_type.elementType, target_type.elementType)
        return F.transform(
            value, lambda element: coerce_to_type(element, *element_types)
        )
    if isinstance(target_type, StringType):
        is_nested = isinstance(source_type, (StructType, ArrayType))
        return F.to_json(value) if is_nested else value.cast(target_type)
    if {type(source_type), type(target_type)} == {LongType, DoubleType}:
        return F.when(value.try_cast(target_type) == value, value.try_cast(target_type))
    return F.lit(None).cast(target_type)


def _coerce_variant(value: Column, target_type: DataType) -> Column:
    if isinstance(target_type, StructType):
        shallow_type = StructType(
            [StructField(name, VariantType()) for name in target_type.names]
        )
    elif isinstance(target_type, ArrayType):
        shallow_type = ArrayType(VariantType())
    else:
        type_pattern = _VARIANT_TYPES.get(target_type.typeName(), "")
        return F.when(
            F.schema_of_variant(value).rlike(f"^({type_pattern})"),
            value.try_cast(target_type),
        )
    return bind_once(
        value.try_cast(shallow_type),
        lambda col: coerce_to_type(col, shallow_type, target_type),
    )


def is_non_empty(value: Column, data_type: DataType) -> Column:
    """Return whether a top-level value of the inferred ``data_type`` is not null, [] or {}."""
    if isinstance(data_type, VariantType):
        return value.isNotNull() & ~F.to_json(value).isin("[]", "{}")
    return value.isNotNull() & (
        F.size(value) > 0 if isinstance(data_type, ArrayType) else F.lit(True)
    )
