import itertools
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_id,
    compute_expected_components,
    make_documents_df,
    generate_text,
    run_reference_sql,
    with_null_and_duplicate_ids,
)
from tracelake import scratch
from tracelake.llm.components import link_classes
from tracelake.llm.divide_skip import merge_skip
from tracelake.llm.jaccard_join import find_similar_documents
from tracelake.llm.queries import similar_documents
from tracelake.session import clone_session


def brute_force_jaccard_join(texts, threshold_percent, shingle_size):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - shingle_size + 1)) if words else ()
        shingles[doc_id] = {tuple(words[i : i + shingle_size]) for i in starts}
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in itertools.combinations(
            shingles.items(), 2
        )
        if (overlap := len(left_set & right_set))
        and 100 * overlap >= threshold_percent * len(left_set | right_set)
    ]
    return {
        doc_id: (len(shingles[doc_id]), *component)
        for doc_id, component in compute_expected_components(shingles, edges).items()
    }


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize("count_links", [False, True])
@pytest.mark.parametrize(
    "percent, words, shard_postings", [(80, 5, 900), (50, 2, 9000)]
)
def test_components_and_link_counts_match_brute_force(
    spark, percent, words, shard_postings, count_links
):
    vocabulary = [f"w{i}" for i in range(400)]
    edge_cases = [None, "", " \n", " \n", "One two", "one\tTWO ", "É", "é"]
    edge_cases += ["a b c d", "a b c d e", "x " * 9]
    at_threshold = [" ".join(vocabulary[:size]) for size in (104, 84, 67)]
    chain = [" ".join(vocabulary[start : start + 100]) for start in range(150, 300, 9)]
    near_duplicates = [
        apply_random_edits(generate_text(i % 5 // 4, 110), i % 4, i) for i in range(160)
    ]
    shared_prefix = [
        generate_text(0, 60) + " " + generate_text(i, 40) for i in range(10, 40)
    ]
    long_texts = [
        generate_text(7, 6000),
        apply_random_edits(generate_text(7, 6000), 60, 0),
    ]
    texts = [
        *edge_cases,
        *at_threshold,
        *chain,
        *near_duplicates,
        *shared_prefix,
        *long_texts,
    ]
    texts = dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    docs = make_documents_df(spark, with_null_and_duplicate_ids(texts))
    result_df = find_similar_documents(
        docs, percent, words, count_links, shard_postings, 9000
    )
    expected = brute_force_jaccard_join(texts, percent, words)
    assert collect_by_id(result_df) == {
        doc_id: row[: 2 + count_links] for doc_id, row in expected.items()
    }


def test_search_count_scales_linearly_with_cluster_size(spark, monkeypatch):
    def link_classes_spy(members, summaries):
        search_counts.append(summaries.count())
        return link_classes(members, summaries)

    search_counts = []
    monkeypatch.setattr("tracelake.llm.jaccard_join.link_classes", link_classes_spy)
    texts = [f"{generate_text(0, 60)} end{i}" for i in range(3000)]
    result_df = find_similar_documents(
        make_documents_df(spark, enumerate(texts)), shard_postings=6000
    )
    assert set(collect_by_id(result_df, "component_id").values()) == {(0,)}
    assert search_counts[0] < 5 * len(texts)


def test_small_steps_do_not_write_one_file_per_shuffle_partition(spark, monkeypatch):
    def store_spy(df, **options):
        stored_df = original_store(df, **options)
        file_counts.append(len(stored_df.inputFiles()))
        return stored_df

    file_counts = []
    original_store = scratch.store
    cores = spark.sparkContext.defaultParallelism
    for module in ("scratch", "llm.steps", "operators.graphs"):
        monkeypatch.setattr(f"tracelake.{module}.store", store_spy)
    overpartitioned_session = clone_session(
        spark,
        {
            "spark.sql.shuffle.partitions": str(5 * cores),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )
    texts = [f"{generate_text(i // 2, 60)} end{i}" for i in range(400)]
    result_df = find_similar_documents(
        make_documents_df(overpartitioned_session, enumerate(texts))
    )
    assert collect_by_id(result_df, "component_id") == {
        n: (n - n % 2,) for n in range(400)
    }
    # Only the two shard search steps use the session's full shuffle partition count.
    assert sum(count > cores for count in file_counts) <= 2


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_input_without_words_has_no_links(spark, texts):
    result_df = find_similar_documents(make_documents_df(spark, texts.items()))
    assert collect_by_id(result_df) == {doc_id: (0, doc_id) for doc_id in texts}


@given(
    st.lists(st.tuples(st.sets(st.integers(0, 12), min_size=1), st.integers(1, 4))),
    st.integers(1, 9),
)
def test_merge_skip_returns_all_entries_meeting_min_weight(posting_lists, min_weight):
    totals = Counter(
        entry for entries, weight in posting_lists for entry in [*entries] * weight
    )
    actual = merge_skip(
        [sorted(entries) for entries, _ in posting_lists],
        [w for _, w in posting_lists],
        min_weight,
    )
    assert list(actual) == sorted(
        item for item in totals.items() if item[1] >= min_weight
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert collect_by_id(similar_documents(spark, data_dir)) == run_reference_sql(
        "similar_documents", data_dir
    )
