import hashlib
import struct
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_documents_df,
    load_document_texts,
    generate_text,
    with_null_and_duplicate_ids,
)
from tracelake.llm import bpe
from tracelake.llm.queries import TOKENIZER_FILE, token_digests

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\x0b\x0c\r\n",
    "It's 2024: they'll SAY 's and ' s",
    "é é ́a ΟΔΟΣ İstanbul ẞ ﬁ",
    "no break wide\x85next\x1cfile\0null",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "漢字かな 👩‍👩‍👧 𝒳",
    "z" * 20_000,
    generate_text(0, 30_000),
]


@pytest.fixture(scope="module")
def path():
    return bpe.tokenizer_path(TOKENIZER_FILE)


def encode_with_reference_tokenizer(path, rows):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        yield doc_id, tuple(ids), packed, tokenizer.decode(
            ids, skip_special_tokens=False
        )


@pytest.mark.parametrize("broadcast_words", [0, 300])
def test_encode_and_decode_match_reference_tokenizer(spark, path, broadcast_words):
    rows = with_null_and_duplicate_ids(
        dict(enumerate([generate_text(1, 20), *EDGE_CASE_TEXTS]))
    )
    actual = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), path, broadcast_words), path
    )
    actual = ((doc_id, tuple(ids), *rest) for doc_id, ids, *rest in actual.collect())
    assert Counter(actual) == Counter(encode_with_reference_tokenizer(path, rows))


def test_token_digests_match_reference_tokenizer(spark, path, data_dir):
    def sha256_hex(content):
        return hashlib.sha256(content).hexdigest()

    assert sorted(token_digests(spark, data_dir).collect()) == [
        (doc_id, len(packed) // 4, sha256_hex(packed), sha256_hex(decoded.encode()))
        for doc_id, _, packed, decoded in encode_with_reference_tokenizer(
            path, sorted(load_document_texts(data_dir).items())
        )
    ]


def test_decode_skips_invalid_token_ids(spark, path):
    rows = [(1, struct.pack("<3I", 320, 10**6, 49407)), (2, None), (3, b"\xff" * 4)]
    encoded_df = spark.createDataFrame(rows, "doc_id long, packed binary")
    actual = {row.doc_id: row.decoded for row in bpe.decode(encoded_df, path).collect()}
    assert actual == {1: "a</w> <|endoftext|>", 2: "", 3: ""}


def test_empty_input_returns_no_rows(spark, path):
    assert bpe.decode(bpe.encode(make_documents_df(spark, []), path), path).count() == 0


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        bpe.encode(
            make_documents_df(spark, []), bpe.tokenizer_path("byte_bpe_50k.json")
        )
