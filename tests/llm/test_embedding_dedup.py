import math

import numpy as np
import pytest

from tests.llm.corpora import (
    collect_by_id,
    compute_expected_components,
    with_conflicting_columns,
)
from tracelake.llm.embedding_dedup import (
    _estimate_tree_count,
    find_near_duplicate_vectors,
)


def table(spark, rows):
    rows = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    return with_conflicting_columns(rows)


def run_with_brute_force_reference(spark, matrix, labels, **options):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    is_link = np.triu(
        (unit_vectors @ unit_vectors.T >= 0.98) & (labels == labels[:, None]), 1
    )
    rows = list(zip(range(len(matrix)), matrix.tolist(), labels.tolist()))
    result_df = find_near_duplicate_vectors(table(spark, rows), **options)
    expected = compute_expected_components(range(len(matrix)), np.argwhere(is_link))
    return collect_by_id(result_df, "component_id", "n_links"), expected


def test_deep_trees_have_high_recall_near_threshold(spark):
    rng = np.random.default_rng(0)
    originals = rng.normal(size=(1000, 64))
    matrix = np.vstack(
        [originals, originals + rng.normal(scale=0.2, size=originals.shape)]
    )
    actual, expected = run_with_brute_force_reference(
        spark, matrix, np.zeros(2000, int), leaf_size=64
    )
    assert all(actual[i][1] <= expected[i][1] for i in expected)
    actual_links, expected_links = (
        sum(n_links for _, n_links in rows.values()) for rows in (actual, expected)
    )
    assert 600 < expected_links < 1600
    assert actual_links >= 0.99 * expected_links


def test_counts_each_link_once_when_cluster_exceeds_leaf_size(spark):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=16) + rng.normal(scale=0.05, size=(200, 16))
    matrix = np.vstack(
        [rng.normal(size=(200, 16)), cluster, cluster[:20].repeat(3, axis=0)]
    )
    labels = (np.arange(len(matrix)) % 7 == 0).astype(int)
    actual, expected = run_with_brute_force_reference(
        spark, matrix, labels, leaf_size=48
    )
    assert actual == expected


@pytest.mark.parametrize("typical_cosine, scattered", [(0.97, 0), (0.975, 5000)])
def test_finds_all_links_when_cluster_spread_is_near_threshold(
    spark, typical_cosine, scattered
):
    rng = np.random.default_rng(2)
    cluster = 1 + rng.normal(scale=math.sqrt(1 / typical_cosine - 1), size=(20_000, 64))
    matrix = np.vstack([cluster, rng.normal(size=(scattered, 64))])
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    link_counts = np.hstack(
        [
            (chunk @ unit_vectors.T >= 0.98).sum(axis=1) - 1
            for chunk in np.split(unit_vectors, 50)
        ]
    )
    rows = [(i, vector, 0) for i, vector in enumerate(matrix.tolist())]
    actual = collect_by_id(find_near_duplicate_vectors(table(spark, rows)), "n_links")
    assert sum(count for (count,) in actual.values()) == link_counts.sum()
    assert actual == {i: (count,) for i, count in enumerate(link_counts)}


def test_tree_count_increases_with_depth():
    one_leaf, shallow, deep, deeper = (
        _estimate_tree_count(10**power, 1024) for power in (3, 5, 7, 9)
    )
    assert 1 == one_leaf < shallow <= 8 < deep < deeper


def test_invalid_and_mismatched_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singletons = [
        *((vector, 1) for vector in invalid_vectors * 2),
        *[([1.0, 2.0], None)] * 2,
    ]
    singletons += [([1.0, 2.0], 2), ([1.0, 2.0, 0.0], 1), ([-1.0, -2.0], 1)]
    duplicates = [
        (-3, [1e-300, 2e-300], 1),
        (-2, [1.0, 2.0], 1),
        (-1, [1e300, 2e300], 1),
    ]
    rows = [
        *((i, *row) for i, row in enumerate(singletons)),
        *duplicates,
        duplicates[1],
        (None, [1.0, 2.0], 1),
    ]
    assert collect_by_id(find_near_duplicate_vectors(table(spark, rows))) == {
        **{i: (0, i, True) for i in range(len(singletons))},
        **{i: (2, -3, i == -3) for i in (-3, -2, -1)},
    }


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [])).count() == 0


def test_rejects_out_of_range_cosine_threshold(spark):
    with pytest.raises(ValueError):
        find_near_duplicate_vectors(table(spark, []), cosine=98)
