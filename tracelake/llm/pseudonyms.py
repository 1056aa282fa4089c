"""Format-preserving pseudonymization of personally identifiable information (PII).

A value that passes its format's validation is parsed as a mixed-radix number, and a keyed Feistel
network permutes all numbers with those radices. The result is formatted in the original layout
with recomputed check digits. A pseudonym is therefore valid and has the same length as the value,
equal values get equal pseudonyms across documents and runs, and distinct values never collide.

The transformation is a single SQL expression, with no shuffle, lookup table or Python UDF.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.columns import evaluate_once, bind_once
from tracelake.llm.corpus import select_text_columns

_FEISTEL_ROUNDS = 10

# The years 1900 through 2099 contain exactly 17 * 4297 days.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
_DATE_FORMATS = {"-": "yyyy-MM-dd", "/": "MM/dd/yyyy", ".": "dd.MM.yyyy"}


class PiiFormat(NamedTuple):
    """A PII type. ``read`` parses a match to a :func:`_mixed_radix_number`, or null if invalid."""

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def pseudonymize(docs: DataFrame, key: str, restore: bool = False) -> DataFrame:
    """Return ``(doc_id, text, kinds)`` with every valid match of :data:`PII_FORMATS` replaced.

    ``kinds`` lists the format of each replaced value, in order. Values that fail validation, such
    as an order number without a Luhn check digit, are unchanged. ``restore`` reverses the
    replacement given the same key. A digest of the key appears in the query plan, so treat plans
    and event logs as secrets too.

    Each input row produces one output row, even with a null or duplicate id. Null or empty text is
    unchanged and has no kinds. Texts are processed whole, other columns are ignored, and empty
    input returns no rows.
    """
    if not key:
        raise ValueError("the key must not be empty")
    key_digest = hashlib.sha256(key.encode()).hexdigest()

    def pseudonymize_value(value: Column) -> Column:
        def pseudonymize_as_kind(kind: Column) -> Column:
            def permute_and_format(number: Column) -> Column:
                digits = _feistel_permute(
                    number, F.concat(F.lit(key_digest), kind), restore
                )
                return F.when(
                    number.isNotNull(),
                    bind_once(
                        digits,
                        lambda permuted: _dispatch_by_kind(
                            kind, lambda fmt: fmt.write(value, permuted)
                        ),
                    ),
                )

            pseudonym = bind_once(
                _dispatch_by_kind(kind, lambda fmt: fmt.read(value)), permute_and_format
            )
            return bind_once(
                pseudonym,
                lambda result: F.struct(
                    F.when(result.isNotNull(), kind).alias("kind"),
                    F.coalesce(result, value).alias("value"),
                ),
            )

        kind_cases = (
            F.when(value.rlike(f"^(?:{fmt.pattern})$"), fmt.kind) for fmt in PII_FORMATS
        )
        return bind_once(F.coalesce(*kind_cases), pseudonymize_as_kind)

    text, replacements = F.col("text"), F.col("found")
    candidates = F.when(
        text.rlike("[0-9@]"),
        F.regexp_extract_all(text, F.lit(_PII_CANDIDATE_PATTERN), 0),
    )
    replaced_text = _replace_matches(
        text, _PII_CANDIDATE_PATTERN, replacements["value"]
    )
    return (
        select_text_columns(docs)
        .withColumn("values", evaluate_once(F.coalesce(candidates, F.array())))
        .withColumn("found", evaluate_once(F.transform("values", pseudonymize_value)))
        .select(
            "doc_id",
            F.when(F.size(replacements) > 0, replaced_text)
            .otherwise(text)
            .alias("text"),
            F.array_compact(replacements["kind"]).alias("kinds"),
        )
    )


def _feistel_permute(number: Column, key: Column, inverse: bool) -> Column:
    """Apply a Feistel network to the digits of ``number``, with even and odd indices as halves."""
    radices = number["radices"]

    def apply_round(digits: Column, round_idx: Column) -> Column:
        other_half = F.filter(
            digits, lambda _, position: (position + round_idx) % 2 == 1
        )

        def shift_digit(digit: Column, position: Column) -> Column:
            parts = (
                part.cast("string")
                for part in (radices, round_idx, position, other_half)
            )
            digest = F.sha2(F.concat_ws("|", key, *parts), 256)
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
            shifted = F.pmod(
                digit - shift if inverse else digit + shift, radices[position]
            )
            return F.when(
                (position + round_idx) % 2 == 0, shifted.cast("int")
            ).otherwise(digit)

        return F.transform(digits, shift_digit)

    rounds = sorted(range(_FEISTEL_ROUNDS), reverse=inverse)
    return F.aggregate(F.lit(rounds), number["digits"], apply_round)


def _dispatch_by_kind(
    kind: Column, build_expr: Callable[[PiiFormat], Column]
) -> Column:
    return F.coalesce(
        *(F.when(kind == fmt.kind, build_expr(fmt)) for fmt in PII_FORMATS)
    )


def _mixed_radix_number(digits: Column, radices: Column | None = None) -> Column:
    """Build a ``(digits, radices)`` struct; ``radices`` defaults to base 10 for every digit."""
    radices = F.array_repeat(F.lit(10), F.size(digits)) if radices is None else radices
    return F.struct(digits.cast("array<int>").alias("digits"), radices.alias("radices"))


def _extract_digits(value: Column, pattern: str = r"\d") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<int>")


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` in ``text`` with the n-th item of ``replacements``."""
    segments = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda segment, replacement: F.concat_ws("", segment, replacement),
    )
    return F.array_join(segments, "")


def _luhn_check_digit(digits: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(digits),
        lambda digit, i: F.when(i % 2 == 0, doubled[digit]).otherwise(digit),
    )
    return F.pmod(F.aggregate(terms, F.lit(0), lambda acc, term: acc - term), 10)


def _parse_card(value: Column) -> Column:
    digits = _extract_digits(value)
    is_valid = _luhn_check_digit(
        F.slice(digits, 1, F.size(digits) - 1)
    ) == F.element_at(digits, -1)
    return F.when(is_valid, _mixed_radix_number(F.slice(digits, 2, F.size(digits) - 2)))


def _format_card(value: Column, digits: Column) -> Column:
    """Format a card number, preserving the first digit because it identifies the card network."""
    payload = F.concat(F.slice(_extract_digits(value), 1, 1), digits)
    return _replace_matches(
        value, r"\d", F.array_append(payload, _luhn_check_digit(payload))
    )


def _iban_check_digits(iban: Column) -> Column:
    """Compute the two ISO 7064 check digits for ``iban``."""
    rotated = F.concat(F.substr(iban, F.lit(5)), F.substring(iban, 1, 2), F.lit("00"))

    def update_remainder(acc: Column, char: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    remainder = F.aggregate(
        F.regexp_extract_all(rotated, F.lit(r"\w"), 0), F.lit(0), update_remainder
    )
    return F.format_string("%02d", 98 - remainder)


def _parse_iban(value: Column) -> Column:
    is_valid = F.substring(value, 3, 2) == _iban_check_digits(value)
    return F.when(
        is_valid, _mixed_radix_number(_extract_digits(F.substr(value, F.lit(5))))
    )


def _format_iban(value: Column, digits: Column) -> Column:
    account = _replace_matches(F.substr(value, F.lit(5)), r"\d", digits)
    unchecked_iban = F.concat(F.substring(value, 1, 4), account)
    return bind_once(
        unchecked_iban, lambda iban: F.overlay(iban, _iban_check_digits(iban), 3)
    )


def _parse_ssn(value: Column) -> Column:
    """Parse an SSN, rejecting all-zero parts and the unissued area numbers 666 and 900-999."""
    area, group, serial = (_extract_digits(value, r"\d+")[i] for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return F.when(is_valid, _mixed_radix_number(digits, F.lit([898, 99, 9999])))


def _format_ssn(_: Column, digits: Column) -> Column:
    area = digits[0] + 1 + (digits[0] >= 665).cast("int")
    return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


def _parse_phone(value: Column) -> Column:
    """Parse the last ten digits, so a number maps the same with or without its country code."""
    digits = _extract_digits(value)
    return F.when(
        F.size(digits).between(10, 15), _mixed_radix_number(F.slice(digits, -10, 10))
    )


def _format_phone(value: Column, digits: Column) -> Column:
    old_digits = _extract_digits(value)
    return _replace_matches(
        value, r"\d", F.concat(F.slice(old_digits, 1, F.size(old_digits) - 10), digits)
    )


def _lookup_by_octet_length(octet: Column, values: tuple[int, int, int]) -> Column:
    return F.lit(list(values))[F.length(octet.cast("string")) - 1]


def _parse_ipv4(value: Column) -> Column:
    """Encode each octet as its index among the octets with the same number of digits."""
    octets = _extract_digits(value, r"\d+")
    return F.when(
        F.array_max(octets) <= 255,
        _mixed_radix_number(
            F.transform(
                octets,
                lambda octet: octet - _lookup_by_octet_length(octet, (0, 10, 100)),
            ),
            F.transform(
                octets, lambda octet: _lookup_by_octet_length(octet, (10, 90, 156))
            ),
        ),
    )


def _format_ipv4(value: Column, digits: Column) -> Column:
    def format_octet(old_octet: Column, digit: Column) -> Column:
        new_octet = digit + _lookup_by_octet_length(old_octet.cast("int"), (0, 10, 100))
        return F.lpad(new_octet.cast("string"), F.length(old_octet), "0")

    return F.array_join(F.zip_with(F.split(value, r"\."), digits, format_octet), ".")


def _dispatch_by_date_format(
    value: Column, build_expr: Callable[[str], Column]
) -> Column:
    cases = (
        F.when(value.contains(sep), build_expr(fmt))
        for sep, fmt in _DATE_FORMATS.items()
    )
    return F.coalesce(*cases)


def _parse_date(value: Column) -> Column:
    high_radix, low_radix = _DAY_RADICES
    date = _dispatch_by_date_format(value, lambda fmt: F.try_to_date(value, fmt))
    return bind_once(
        F.datediff(date, F.lit(_FIRST_DAY)),
        lambda day: F.when(
            day.between(0, high_radix * low_radix - 1),
            _mixed_radix_number(
                F.array(F.floor(day / low_radix), day % low_radix),
                F.lit([high_radix, low_radix]),
            ),
        ),
    )


def _format_date(value: Column, digits: Column) -> Column:
    date = F.date_add(F.lit(_FIRST_DAY), digits[0] * _DAY_RADICES[1] + digits[1])
    return _dispatch_by_date_format(value, lambda fmt: F.date_format(date, fmt))


_LOCAL_PART_CHAR_PATTERN = r"[A-Za-z0-9](?=[^@]*@)"


def _extract_local_part_chars(value: Column) -> Column:
    """Extract the ASCII letters and digits before the ``@``, the only characters to replace."""
    return F.regexp_extract_all(value, F.lit(_LOCAL_PART_CHAR_PATTERN), 0)


def _alphabet_for_char(char: Column) -> Column:
    return (
        F.when(char <= "9", string.digits)
        .when(char <= "Z", string.ascii_uppercase)
        .otherwise(string.ascii_lowercase)
    )


def _parse_email(value: Column) -> Column:
    return _mixed_radix_number(
        F.transform(
            _extract_local_part_chars(value),
            lambda char: F.position(char, _alphabet_for_char(char)) - 1,
        ),
        F.transform(
            _extract_local_part_chars(value),
            lambda char: F.length(_alphabet_for_char(char)),
        ),
    )


def _format_email(value: Column, digits: Column) -> Column:
    new_chars = F.zip_with(
        _extract_local_part_chars(value),
        digits,
        lambda char, digit: F.substr(_alphabet_for_char(char), digit + 1, F.lit(1)),
    )
    return _replace_matches(value, _LOCAL_PART_CHAR_PATTERN, new_chars)


# Supported PII formats. If two patterns match at the same position, the first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}\d][\p{L}\w.%+-]{0,63}+@[A-Za-z\d-]++(?:\.[A-Za-z\d-]++){1,10}",
        _parse_email,
        _format_email,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?",
        _parse_iban,
        _format_iban,
    ),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _parse_card,
        _format_card,
    ),
    PiiFormat("social_security", r"\d{3}-\d\d-\d{4}", _parse_ssn, _format_ssn),
    PiiFormat(
        "date",
        r"\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4}",
        _parse_date,
        _format_date,
    ),
    PiiFormat(
        "ip", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _parse_ipv4, _format_ipv4
    ),
    PiiFormat(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ -]?\d){9,14}?",
        _parse_phone,
        _format_phone,
    ),
)

# Never match inside a longer word or number, but allow a time to follow a date.
_PII_CANDIDATE_PATTERN = (
    r"(?:(?<![\p{L}\d])|(?=[+(]))"
    f"(?:{'|'.join(fmt.pattern for fmt in PII_FORMATS)})"
    r"(?:(?![A-Za-z\d])|(?=T\d\d:))"
)
