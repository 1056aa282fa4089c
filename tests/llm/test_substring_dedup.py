import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    load_document_texts,
    generate_text,
    with_null_and_duplicate_ids,
)
from tracelake.llm.blocks import FAN_OUT, distinct, pack_blocks
from tracelake.llm.difference_cover import repeated_prefixes
from tracelake.llm.substring_dedup import remove_repeated_substrings
from tracelake.llm.windows import minimizers
from tracelake.session import clone_session


def find_repeated_window_starts(
    contents: dict[int, bytes], length: int
) -> set[tuple[int, int]]:
    def iter_windows():
        for doc_id, content in contents.items():
            for start in range(len(content) - length + 1):
                yield doc_id, start, content[start : start + length]

    counts = Counter(window for *_, window in iter_windows())
    return {
        (doc_id, start)
        for doc_id, start, window in iter_windows()
        if counts[window] > 1
    }


def brute_force_substring_dedup(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple]:
    contents = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    masks = {doc_id: bytearray(len(content)) for doc_id, content in contents.items()}
    for doc_id, start in find_repeated_window_starts(contents, length):
        masks[doc_id][start : start + length] = b"x" * length
    return {
        doc_id: (
            len(content),
            [match.span() for match in re.finditer(b"x+", masks[doc_id])],
            bytes(
                byte for byte, is_masked in zip(content, masks[doc_id]) if not is_masked
            ),
        )
        for doc_id, content in contents.items()
    }


def test_substring_dedup_matches_brute_force(spark, data_dir):
    passage = generate_text(1, 90).replace("ñ", "n")
    other_passage = generate_text(2, 90).replace("ñ", "n")
    edge_cases = [
        None,
        "",
        "short",
        "short",
        "a" * 200,
        "b" * 201,
        "xyz" * 9000,
        "\0" * 450,
        "é" + passage[:200] + "é",
        "©" + passage[:200] + "è",
        "1" + other_passage[:199] + "1",
        "2" + other_passage[:199] + "2",
        passage[:120],
        passage[120:],
        generate_text(3, 8000) + passage + generate_text(4, 50) + passage,
        *(
            generate_text(i, i) + generate_text(5, 60) + generate_text(-i, 9)
            for i in range(10, 40)
        ),
        *[generate_text(6, 80)] * 30,
    ]
    texts = dict(list(load_document_texts(data_dir).items())[:150]) | dict(
        enumerate(edge_cases, start=-100)
    )
    docs_df = make_documents_df(spark, with_null_and_duplicate_ids(texts))
    result_df = remove_repeated_substrings(
        docs_df, block_bytes=20_000, range_keys=20_000
    )
    assert collect_by_id(result_df) == brute_force_substring_dedup(texts, 200)


@pytest.fixture
def sorted_sizes(monkeypatch) -> list[int]:
    def spy_repeated_prefixes(blocks, *args):
        sizes.append(blocks.size)
        return repeated_prefixes(blocks, *args)

    sizes = []
    monkeypatch.setattr(
        "tracelake.llm.substring_dedup.repeated_prefixes", spy_repeated_prefixes
    )
    return sizes


def test_duplicate_passage_is_suffix_sorted_only_in_candidate_regions(
    spark, sorted_sizes
):
    passage = random.Random(0).randbytes(10_000).hex()
    texts = dict(
        enumerate(
            [
                None,
                "",
                passage,
                passage,
                generate_text(1, 60) + passage + generate_text(2, 60),
                *(f"<{passage[start : start + 60]}>" for start in (3000, 3070, 9000)),
                f"<{passage[15_000:15_059]}>",
            ]
        )
    )
    # Use one shuffle partition. With so few regions, each would otherwise get its own task, and
    # segments from different regions would never be processed together.
    single_partition_spark = clone_session(spark, {"spark.sql.shuffle.partitions": "1"})
    result_df = remove_repeated_substrings(
        make_documents_df(single_partition_spark, with_null_and_duplicate_ids(texts)),
        length=60,
    )
    assert collect_by_id(result_df) == brute_force_substring_dedup(texts, 60)
    assert 0 < sorted_sizes[0] < len(passage) / 10


def test_removes_exact_duplicates_when_suffix_sort_input_is_empty(spark, sorted_sizes):
    texts = dict(enumerate(["one text", "one text", "other", None]))
    result_df = remove_repeated_substrings(
        make_documents_df(spark, with_null_and_duplicate_ids(texts)), length=5
    )
    assert collect_by_id(result_df) == brute_force_substring_dedup(texts, 5)
    assert sorted_sizes == [0]


@pytest.mark.parametrize(
    "length, alphabet, fan_out",
    [
        (2, range(256), FAN_OUT),
        (8, b"abc", FAN_OUT),
        (13, b"\0\1", FAN_OUT),
        (8, b"abc", 6),
    ],
)
def test_suffix_sort_alone_finds_all_repeated_windows(
    spark, monkeypatch, length, alphabet, fan_out
):
    monkeypatch.setattr("tracelake.llm.blocks.FAN_OUT", fan_out)
    rng = random.Random(length)
    contents = {
        i: bytes(rng.choices(alphabet, k=rng.randint(0, 300))) for i in range(50)
    }
    contents_df = spark.createDataFrame(contents.items(), "id long, content binary")
    runs = repeated_prefixes(
        pack_blocks(contents_df, 700), length, range_keys=300
    ).collect()
    repeated_starts = {
        (run.id, start) for run in runs for start in range(run.start, run.stop)
    }
    assert repeated_starts == find_repeated_window_starts(contents, length)
    assert 100 < len(repeated_starts) < 0.9 * sum(map(len, contents.values()))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).count() == 0


@given(st.text("ab", max_size=80).map(str.encode))
def test_equal_windows_select_equal_minimizers_at_distinct_positions(content):
    keys, window_counts = minimizers(np.frombuffer(content, np.uint8), 7, 4)
    minimizer_indices = np.arange(len(keys)).repeat(window_counts)
    first_starts = {}
    for start in range(len(content) - 6):
        first_start = first_starts.setdefault(content[start : start + 7], start)
        assert keys[minimizer_indices[first_start]] == keys[minimizer_indices[start]]
        assert (
            first_start == start
            or minimizer_indices[first_start] != minimizer_indices[start]
        )


@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 5, 2**31, 2**47, 2**61])] * 3)))
def test_distinct_ranks_records_of_any_bit_width_in_sorted_order(records):
    first_indices, ranks = distinct(*np.array(records, np.int64).reshape(-1, 3).T)
    sorted_records = sorted(set(records))
    assert [records[i] for i in first_indices] == sorted_records
    assert [sorted_records[rank] for rank in ranks] == records
