import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    with_null_and_duplicate_ids,
)
from tracelake.llm.mixing import allocate_document_counts, mix_sources
from tracelake.llm.queries import source_mix


def make_corpus_df(spark, sizes_by_source):
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    texts = enumerate("w \t" * size for _, size in pairs)
    return make_documents_df(spark, texts, [source for source, _ in pairs])


def summarize_by_source(mix_df) -> dict:
    totals = mix_df.groupBy("source", "source_size", "target").sum("taken").collect()
    return {source: tuple(metrics) for source, *metrics in totals}


@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 4), max_size=5), st.floats(0, 1)
)
def test_allocation_minimizes_deviation_from_budget(counts_by_size, fraction):
    sizes, counts = (
        np.array(sorted(counts_by_size.items(), reverse=True), np.int64)
        .reshape(-1, 2)
        .T
    )
    word_budget = int(fraction * (sizes @ counts))
    allocation = allocate_document_counts(sizes, counts, word_budget)
    all_allocations = itertools.product(*(range(count + 1) for count in counts))
    assert np.all((0 <= allocation) & (allocation <= counts))
    assert abs(allocation @ sizes - word_budget) == min(
        abs(sizes @ c - word_budget) for c in all_allocations
    )


def test_large_source_meets_budget_exactly_without_length_bias():
    sizes = np.arange(20_000, 0, -1)
    counts = 10**11 // sizes**2
    word_budget = int(sizes @ counts) // 3
    allocation = allocate_document_counts(sizes, counts, word_budget)
    assert allocation @ sizes == word_budget
    assert np.allclose(allocation / counts, 1 / 3, atol=0.01)


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    # The sorted sources B, a, é and null have weights 3, 1, 2 and 3 and share a 1,500-word budget.
    # B hits its cap immediately; null does so only after B's excess is redistributed. No subset
    # of the 7- and 10-word documents in é sums to its rounded target of 587 words.
    sizes = {"a": [1] * 300, None: [130, 130], "é": [7] * 50 + [10] * 4, "B": [50, 0]}
    assert summarize_by_source(mix_sources(make_corpus_df(spark, sizes))) == {
        "B": (50, 100, 100),
        "a": (300, pytest.approx(880 / 3), 293),
        "é": (390, pytest.approx(1760 / 3), 586),
        None: (260, 520, 520),
    }


def test_mix_depends_on_seed_but_not_on_partitioning(spark):
    rng = random.Random(0)
    sizes = {"hot": [5] * 900, "varied": [rng.randint(1, 60) for _ in range(300)]}
    docs = make_corpus_df(spark, sizes)
    baseline = collect_by_id(mix_sources(docs, budget=0.5), "copies")
    assert (
        collect_by_id(mix_sources(docs.repartition(7), budget=0.5), "copies")
        == baseline
    )
    assert collect_by_id(mix_sources(docs, budget=0.5, seed=1), "copies") != baseline


def test_null_and_blank_texts_use_no_budget(spark):
    result_df = mix_sources(
        make_documents_df(
            spark, with_null_and_duplicate_ids({1: None, 2: "", 3: " \n"})
        )
    )
    metrics = collect_by_id(result_df, "size", "source_size", "target", "taken")
    assert metrics == dict.fromkeys((1, 2, 3), (0, 0, 0, 0))


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_documents_df(spark, [])).count() == 0


def test_query_minimizes_deviation_from_each_source_target(spark, data_dir):
    mix_df = source_mix(spark, data_dir)
    rows = mix_df.collect()
    source_metrics = summarize_by_source(mix_df)
    sizes, targets, _ = np.array(list(source_metrics.values())).T
    assert targets.sum() == pytest.approx(1.5 * sizes.sum()) and np.all(
        targets <= 2 * sizes
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    for source, (size, target, sampled_words) in source_metrics.items():
        reachable_totals = {round(target) // size * size}
        for row in rows:
            if row.source == source:
                reachable_totals |= {total + row.size for total in reachable_totals}
        assert abs(sampled_words - round(target)) == min(
            abs(total - round(target)) for total in reachable_totals
        )
