import random

import pytest

from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    load_document_texts,
    generate_text,
    with_null_and_duplicate_ids,
)
from tracelake.llm.line_dedup import remove_repeated_lines


def count_words(lines):
    return sum(len(line.encode().split()) for line in lines)


def brute_force_line_dedup(texts, min_lines):
    seen, expected = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = [] if text is None else text.split("\n")
        non_blank = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\v\f\r"))
        ]
        removed = set()
        for length in range(1, min_lines + 1):
            for start in range(len(non_blank) - length + 1):
                line_numbers, sequence = zip(*non_blank[start : start + length])
                if sequence in seen and (
                    length == min_lines or count_words(sequence) > 50
                ):
                    removed.update(range(line_numbers[0], line_numbers[-1] + 1))
                seen.add(sequence)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        span_starts, span_ends = (
            sorted(i for i in removed if i + step not in removed) for step in (-1, 1)
        )
        expected[doc_id] = (
            deduped_text,
            len(lines),
            len(removed),
            list(zip(span_starts, span_ends)),
        )
    return expected


def test_removes_repeated_sequence_and_keeps_shorter_repeats(spark):
    texts = {1: "a\nb\nc\nd", 2: "x\n a\r\n\nb\nc\nd\ny\na\nb"}
    assert collect_by_id(
        remove_repeated_lines(make_documents_df(spark, texts.items()))
    ) == {
        1: ("a\nb\nc\nd", 4, 0, []),
        2: ("x\ny\na\nb", 9, 5, [(1, 5)]),
    }


def test_removes_repeats_over_fifty_words_regardless_of_line_count(spark):
    long_line = generate_text(0, 51)
    first_half = generate_text(1, 25)
    second_half = generate_text(2, 26)
    at_limit_template = (
        f"{generate_text(3, 50)}\n{{}}\n{generate_text(4, 25)}\n{generate_text(5, 25)}"
    )
    texts = {
        1: long_line,
        2: f"{first_half}\n{second_half}",
        3: long_line,
        4: f"a\n {long_line}\r\nb",
        5: f"c\n{first_half}\n\n{second_half}\nd\n{first_half}",
        6: f"{long_line}\nb",
        7: f"{generate_text(6, 60)}\n{generate_text(6, 60)}",
        8: at_limit_template.format("e"),
        9: at_limit_template.format("f"),
    }
    assert collect_by_id(
        remove_repeated_lines(make_documents_df(spark, texts.items()))
    ) == {
        1: (long_line, 1, 0, []),
        2: (texts[2], 2, 0, []),
        3: ("", 1, 1, [(0, 0)]),
        4: ("a\nb", 3, 1, [(1, 1)]),
        5: (f"c\nd\n{first_half}", 6, 3, [(1, 3)]),
        6: ("", 2, 2, [(0, 1)]),
        7: (generate_text(6, 60), 2, 1, [(1, 1)]),
        8: (texts[8], 4, 0, []),
        9: (texts[9], 4, 0, []),
    }


@pytest.mark.parametrize("min_lines, gram_lines", [(3, 2), (1, 1), (6, 2)])
def test_line_dedup_matches_brute_force(spark, data_dir, min_lines, gram_lines):
    rng = random.Random(0)
    random_texts = [
        "\n".join(rng.choices(["a", "b", "c ", ""], k=k)) for k in range(60)
    ]
    long_text = "\n".join(f"line {i % 15_000}" for i in range(20_000))
    edge_cases = [
        None,
        "",
        "\n\n\n\n",
        "same\n" * 9,
        long_text,
        *["x\ny\nz"] * 40,
        *random_texts,
    ]
    texts = load_document_texts(data_dir) | dict(
        enumerate(edge_cases, start=-len(edge_cases))
    )
    result_df = remove_repeated_lines(
        make_documents_df(spark, with_null_and_duplicate_ids(texts)),
        min_lines,
        gram_lines,
    )
    assert collect_by_id(result_df) == brute_force_line_dedup(texts, min_lines)


def test_deduplicates_very_long_document_without_truncation(spark):
    unique_text = "\n".join(f"line {i}" for i in range(100_000))
    result_df = remove_repeated_lines(
        make_documents_df(spark, [(1, f"{unique_text}\n{unique_text}")])
    )
    assert collect_by_id(result_df) == {
        1: (unique_text, 200_000, 100_000, [(100_000, 199_999)])
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).count() == 0
