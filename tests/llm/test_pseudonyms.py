"""Pseudonymization tests. All numbers, dates and addresses are synthetic or public test values."""

import ipaddress
import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    load_document_texts,
    generate_text,
)
from tracelake.llm.pseudonyms import pseudonymize

VALID_PII_VALUES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "667-01-0001": "social_security",
    "2024-02-29": "date",
    "02/29/2024": "date",
    "29.02.2024": "date",
    "203.0.113.77": "ip",
    "+1 (415) 555-0132": "phone",
    "415.555.0132": "phone",
    "+44 20 7946 0958": "phone",
    "Jo.Doé+7@mail.example.com": "email",
}
INVALID_PII_VALUES = [
    "4111111111111112",
    "DE88370400440532013000",
    "666-01-0001",
    "123-00-4567",
    "2023-02-29",
    "1899-12-31",
    "13/13/2024",
    "256.1.1.1",
    "1.2.3.4.5",
    "x4111111111111111",
    "12345",
    "a@b",
]


def collect_pseudonymized(spark, texts, key="test key", **options) -> list[tuple]:
    rows_by_id = collect_by_id(
        pseudonymize(make_documents_df(spark, enumerate(texts)), key, **options)
    )
    return [rows_by_id[i] for i in range(len(rows_by_id))]


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def get_format_mask(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def test_pseudonyms_are_valid_and_preserve_format(spark):
    results = dict(
        zip(VALID_PII_VALUES, collect_pseudonymized(spark, VALID_PII_VALUES))
    )
    for value, (pseudonym, [pii_type]) in results.items():
        assert pii_type == VALID_PII_VALUES[value]
        assert pseudonym != value and get_format_mask(pseudonym) == get_format_mask(
            value
        )
        if pii_type == "card":
            luhn_terms = (
                int(d) * (1 + i % 2)
                for i, d in enumerate(reversed(extract_digits(pseudonym)))
            )
            assert sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
        if pii_type == "iban":
            rotated = (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
            assert int("".join(str(int(c, 36)) for c in rotated)) % 97 == 1

    pseudonyms = {value: pseudonym for value, (pseudonym, _) in results.items()}
    ipaddress.ip_address(pseudonyms["203.0.113.77"])
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (415) 555-0132"]) == "1" + extract_digits(
        pseudonyms["415.555.0132"]
    )
    date_formats = {
        "2024-02-29": "%Y-%m-%d",
        "02/29/2024": "%m/%d/%Y",
        "29.02.2024": "%d.%m.%Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonyms[value], fmt)
                for value, fmt in date_formats.items()
            }
        )
        == 1
    )


def test_pseudonyms_are_consistent_and_non_pii_text_is_unchanged(spark):
    pii_text = ", ".join(VALID_PII_VALUES)
    non_pii_texts = [None, "", *INVALID_PII_VALUES]
    adjacent_pii = "+1 (415) 555-0132 4111111111111111 2024-02-29T10:00"
    texts = [
        pii_text,
        f"{generate_text(0, 30_000)} 😀 ({pii_text}).",
        adjacent_pii,
        *non_pii_texts,
    ]
    (pseudonymized, pii_types), (long_text, _), (_, adjacent_types), *unchanged = (
        collect_pseudonymized(spark, texts)
    )
    assert pii_types == list(VALID_PII_VALUES.values())
    assert long_text == f"{generate_text(0, 30_000)} 😀 ({pseudonymized})."
    assert adjacent_types == ["phone", "card", "date"]
    assert unchanged == [(text, []) for text in non_pii_texts]
    assert (
        collect_pseudonymized(spark, [pii_text], "another key")[0][0] != pseudonymized
    )


def test_pseudonymization_is_a_permutation_within_a_format(spark):
    addresses = [".".join(f"{number:04d}") for number in range(10_000)]
    dates = [
        str(date(1900, 1, 1) + timedelta(day))
        for day in (*range(0, 73_049, 97), 73_048)
    ]
    results = collect_pseudonymized(spark, [" ".join(addresses), " ".join(dates)])
    new_addresses, new_dates = (text.split() for text, _ in results)
    assert sorted(new_addresses) == addresses != new_addresses
    assert len(set(map(date.fromisoformat, new_dates))) == len(dates)


def test_restore_with_same_key_recovers_original_texts(spark, data_dir):
    texts = [", ".join(VALID_PII_VALUES), *load_document_texts(data_dir).values()]
    pseudonymized = [text for text, _ in collect_pseudonymized(spark, texts)]
    assert sum(old != new for old, new in zip(texts, pseudonymized)) > 20
    assert [
        text for text, _ in collect_pseudonymized(spark, pseudonymized, restore=True)
    ] == texts


def test_preserves_all_rows_without_python_udf_or_shuffle(spark, capsys):
    rows = [(None, "a"), (1, "b"), (1, "b")]
    result_df = pseudonymize(
        spark.createDataFrame(rows, "doc_id long, text string"), "key"
    )
    assert Counter(result_df.select("doc_id", "text").collect()) == Counter(rows)
    result_df.explain()
    assert not re.findall("Python|Arrow|Exchange", capsys.readouterr().out)
    assert pseudonymize(make_documents_df(spark, []), "key").count() == 0


def test_rejects_empty_key(spark):
    with pytest.raises(ValueError):
        pseudonymize(make_documents_df(spark, []), "")
