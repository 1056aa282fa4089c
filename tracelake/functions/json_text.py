"""Strict JSON validation and parsing.

Spark's parsers stop after the first value and accept single quotes, so on their own they would
accept ``{"a": 1} <html>`` as valid. These checks wrap the text in an array followed by a sentinel:
the text is exactly one value only if the sentinel is parsed as the second of two elements.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

PARSED = "parsed"
NOT_OBJECT = "not_object"
MALFORMED = "malformed"
STRING_TAG, NUMBER_TAG = "s", "n"

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}
_LIST = "tracelake_values"
_END = "tracelake_end_of_text"
_END_SENTINEL_JSON = f'{{"{_END}":true}}'


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object, without materializing its values.

    Never returns null.
    """
    return _ends_at_sentinel(
        F.concat(F.lit("["), text, F.lit(f",{_END_SENTINEL_JSON}]"))
    )


def _ends_at_sentinel(wrapped_json: Column) -> Column:
    parsed = F.from_json(
        wrapped_json, f"array<struct<{_END}:boolean>>", _STRICT_JSON_OPTIONS
    )
    expected_flags = (F.lit(None).cast("boolean"), F.lit(True))
    return parsed.eqNullSafe(
        F.array(*(F.struct(flag.alias(_END)) for flag in expected_flags))
    )


def json_status(text: Column, is_object: Column | None = None) -> Column:
    """Classify text as ``parsed`` (one JSON object), ``not_object`` (other JSON) or ``malformed``.

    Pass ``is_object`` to reuse a precomputed object check.
    """
    as_member = F.concat(F.lit('[{"value":'), text, F.lit(f"}},{_END_SENTINEL_JSON}]"))
    # Parsing as an object member rejects empty text; as an array element, trailing members.
    as_element = F.concat(
        F.lit('[{"value":['), text, F.lit(f"]}},{_END_SENTINEL_JSON}]")
    )
    return (
        F.when(is_json_object(text) if is_object is None else is_object, PARSED)
        .when(_ends_at_sentinel(as_member) & _ends_at_sentinel(as_element), NOT_OBJECT)
        .otherwise(MALFORMED)
    )


def parse_validated_json(text: Column, schema: StructType | str) -> Column:
    """Parse an already validated JSON object. A type mismatch nulls only the affected field."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_object(text: Column, schema: StructType | str) -> Column:
    """Parse the text into a struct, or return null if it is not exactly one JSON object.

    Error-free documents are validated and parsed in a single pass. Parser output is unreliable
    after an error, so such text is validated separately and reparsed if the only problem was a
    type mismatch.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    schema_with_sentinel = StructType([*schema, StructField(_END, BooleanType())])
    first_pass = F.from_json(
        F.concat(F.lit(f'{{"{_LIST}":['), text, F.lit(f",{_END_SENTINEL_JSON}]}}")),
        StructType().add(_LIST, ArrayType(schema_with_sentinel)).add("error", "string"),
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "error"},
    )

    def extract_if_valid(parsed: Column) -> Column:
        document = F.get(parsed[_LIST], 0)
        sentinel = F.get(parsed[_LIST], 1)
        return F.when(
            parsed["error"].isNull() & sentinel[_END], document.dropFields(_END)
        )

    return F.coalesce(
        F.transform(F.array(first_pass), extract_if_valid)[0],
        F.when(is_json_object(text), parse_validated_json(text, schema)),
    )


def quote_json_numbers(text: Column, tag: str = "") -> Column:
    """Quote each number in valid JSON so that parsing preserves its original representation."""
    next_number_pattern = (
        rf'\G((?:[^"\d-]++|"{_STRING_BODY_PATTERN}")*+)([-\d][-+.\deE]*+)'
    )
    return F.regexp_replace(text, next_number_pattern, f'$1"{tag}$2"')


def tag_json_scalars(text: Column, keep_strings: bool = True) -> Column:
    """Rewrite every key, string and number in valid JSON as a string prefixed with a type tag.

    When a value is then parsed as a string, its first character identifies its type. If
    ``keep_strings`` is false, string values (but not keys) are replaced by the tag alone.
    """
    string_pattern = f'"({_STRING_BODY_PATTERN})"'
    if not keep_strings:
        string_pattern = (
            rf'"(?:({_STRING_BODY_PATTERN})"(?=\s*+:)|{_STRING_BODY_PATTERN}")'
        )
    return quote_json_numbers(
        F.regexp_replace(text, string_pattern, f'"{STRING_TAG}$1"'), NUMBER_TAG
    )


def is_within_nesting_depth(text: Column, max_depth: int) -> Column:
    """Check whether valid JSON is an object or array nested at most ``max_depth`` levels deep."""
    container_pattern = "(?!)"
    for _ in range(max_depth):
        container_pattern = rf'[\[{{](?:[^"\[\]{{}}]++|"{_STRING_BODY_PATTERN}"|{container_pattern})*+[\]}}]'
    return text.rlike(rf"\A{container_pattern}\z")


def single_line(text: Column) -> Column:
    """Collapse valid JSON to one line. Line breaks only occur between tokens, so values are safe."""
    return F.regexp_replace(text, r"[\r\n][\r\n\t ]*", "")
