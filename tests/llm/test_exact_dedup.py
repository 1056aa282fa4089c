import hashlib
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    generate_text,
    run_reference_sql,
    with_null_and_duplicate_ids,
)
from tracelake.llm.exact_dedup import MAX_TRIE_BYTES, find_exact_duplicates
from tracelake.llm.patricia import PatriciaTrie, Terminal
from tracelake.llm.queries import exact_duplicates


@given(
    st.lists(st.text("ab", max_size=6).map(str.encode), min_size=1),
    st.integers(0, 6000),
)
def test_trie_retains_or_spills_all_copies_of_a_string(strings, max_bytes):
    trie, spilled = PatriciaTrie(), Counter()
    for doc_id, content in enumerate(strings):
        if not trie.insert(content, Terminal(doc_id, 1, [doc_id])):
            spilled[content] += 1
        elif trie.held_bytes > max_bytes:
            spilled.update(
                {
                    content: terminal.copies
                    for content, terminal in trie.spill(max_bytes)
                }
            )
    retained = dict(trie.terminals())
    assert retained and not retained.keys() & spilled.keys()
    assert trie.held_bytes <= max_bytes or len(retained) == 1
    assert {
        content: terminal.copies for content, terminal in retained.items()
    } | spilled == Counter(strings)
    assert all(
        terminal.owner == strings.index(content)
        for content, terminal in retained.items()
    )


@pytest.mark.parametrize(
    "trie_bytes", [MAX_TRIE_BYTES, 4000], ids=["roomy", "spilling"]
)
def test_duplicate_groups_match_brute_force(spark, trie_bytes):
    long_text = generate_text(0, 5000)
    edge_cases = [
        None,
        "",
        " ",
        "\t\n",
        "a b",
        "a \r\n b",
        " a b",
        "a b ",
        "A b",
        "a b",
        "a",
        "ab",
    ]
    texts = [
        *edge_cases,
        long_text,
        long_text + "!",
        long_text,
        *["hot"] * 60,
        *(generate_text(i % 70, 3) for i in range(120)),
    ]
    texts = {100 - i: text for i, text in enumerate(texts)}
    ids_by_text = defaultdict(list)
    for doc_id, text in texts.items():
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    assert collect_by_id(
        find_exact_duplicates(
            make_documents_df(spark, with_null_and_duplicate_ids(texts)), trie_bytes
        )
    ) == {
        doc_id: (
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    }


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    assert collect_by_id(exact_duplicates(spark, data_dir)) == run_reference_sql(
        "exact_duplicates", data_dir
    )
