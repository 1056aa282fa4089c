"""Tests for toxicity training and scoring, using synthetic insults and sentences."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import collect_by_id, make_documents_df, generate_text
from tracelake.llm.queries import toxicity_scores
from tracelake.llm.string_kernel import LandmarkKernel, fit_svm
from tracelake.llm.toxicity import score_toxicity, train_toxicity

INSULTS = ["blockhead", "nitwit", "dimwitted"]
WORDS = [*INSULTS, "blockxhead", "witwitwit", "ab", "a", "", "ñññ"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    sentences = {
        i: f"{generate_text(i, 6)} {generate_text(-i, 5)}." for i in range(1, 400)
    }
    sentences |= {
        i: f"{generate_text(i, 4)} {INSULTS[i % 3]} {generate_text(-i, 5)}."
        for i in range(400, 460)
    }
    labels = [(i, int(i >= 400)) for i in sentences] + [
        (None, 1),
        (1, None),
        (400, 0),
        (999, 1),
    ]
    return train_toxicity(
        make_documents_df(spark, [*sentences.items(), (5, None)]),
        make_labels_df(spark, labels),
    )


def compute_reference_kernel(left: str, right: str) -> float:
    def extract_features(word):
        padded, weights = f"<{word}>", Counter()
        for positions in itertools.combinations(range(len(padded)), 4):
            if (skipped := positions[-1] - positions[0] - 3) <= 2:
                weights[tuple(padded[position] for position in positions)] += (
                    0.9**skipped
                )
        norm = np.linalg.norm(list(weights.values()))
        return {subsequence: weight / norm for subsequence, weight in weights.items()}

    right_features = extract_features(right)
    return (
        sum(
            weight * right_features.get(key, 0)
            for key, weight in extract_features(left).items()
        )
        ** 3
    )


def test_kernel_matches_reference_and_nystrom_features_reproduce_gram_matrix():
    kernel = LandmarkKernel(WORDS)
    gram = np.zeros((len(WORDS),) * 2)
    for word, landmark, value in kernel.values(WORDS):
        gram[word, landmark] = value
    assert np.allclose(
        gram, [[compute_reference_kernel(a, b) for b in WORDS] for a in WORDS]
    )
    features = gram @ kernel.nystrom_map()
    assert np.allclose(features @ features.T, gram)


def test_svm_finds_maximum_margin():
    features = np.array([[1.0, 0.0], [1.0, 1.0], [3.0, 0.0]])
    labels = np.array([1, -1, 1])
    assert fit_svm(features, labels, np.full(3, 1e6)) == pytest.approx(
        [2, -2], abs=1e-3
    )


def test_detects_insults_when_obfuscated_or_in_long_documents(spark, model):
    obfuscated_insults = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "n i t w i t",
        "block-head",
        "block7head",
        "dimwiitted",
    ]
    toxic = [
        f"{generate_text(0, 9)} {word} {generate_text(1, 9)}"
        for word in obfuscated_insults
    ]
    toxic.append(f"{generate_text(2, 40_000)} blockhead")
    clean = [
        None,
        "",
        " \n",
        "...",
        "a block ahead",
        "x" * 50_000,
        generate_text(2, 40_000),
    ]
    scored_df = score_toxicity(
        make_documents_df(spark, enumerate(toxic + clean)), model
    )
    predictions = collect_by_id(scored_df, "predicted", "score")
    assert [predictions[i][0] for i in sorted(predictions)] == [1] * len(toxic) + [
        0
    ] * len(clean)
    assert all(0 <= score <= 1 for _, score in predictions.values())


def test_scores_every_row_and_preserves_other_columns(spark, model):
    docs_df = make_documents_df(spark, [(None, "nitwit"), (1, "fine"), (1, "fine")])
    scored_df = score_toxicity(docs_df, model)
    assert sorted(scored_df.columns) == sorted(docs_df.columns)
    assert Counter(scored_df.select("doc_id", "predicted").collect()) == {
        (None, 1): 1,
        (1, 0): 2,
    }
    assert score_toxicity(make_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize("marks", [[], [(1, 1)], [(1, 0)], [(1, 1), (2, 0)]])
def test_predicts_non_toxic_with_insufficient_training_data(spark, marks):
    docs_df = make_documents_df(spark, [(1, "some words"), (2, None)])
    scored_df = score_toxicity(
        docs_df, train_toxicity(docs_df, make_labels_df(spark, marks))
    )
    assert collect_by_id(scored_df, "predicted") == {1: (0,), 2: (0,)}


def test_predicts_held_out_labels(spark, data_root):
    dataset_dir = data_root / "sf0.1"
    predictions = collect_by_id(toxicity_scores(spark, str(dataset_dir)))
    assert all(
        row[0] == (zlib.crc32(b"%d" % i) % 3 == 1) for i, row in predictions.items()
    )
    labels = pq.read_table(dataset_dir / "labels.parquet").to_pylist()
    confusion_matrix = Counter(
        (label["toxic"], predictions[label["doc_id"]][2])
        for label in labels
        if predictions[label["doc_id"]][0]
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
