"""Train the toxicity classifier on a bounded sample of labelled texts.

The SVM is trained on sentences. Every sentence of a clean text is a negative example. A toxic text
may be mostly harmless, so only its sentences that contain a toxic word (one significantly
associated with toxic texts) are positive examples. The toxic words and the most similar clean words
are the Nystroem landmarks. The positives are augmented by inserting a character into toxic words.

A logistic calibration curve, fitted to the text labels, then maps sentence margins to a score.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tracelake.llm.blocks import distinct, run_start_mask
from tracelake.llm.sentences import TokenizedSentences, split_sentences
from tracelake.llm.string_kernel import LandmarkKernel, fit_svm

# Misclassification costs for a sentence and an obfuscated word, and obfuscations per toxic word.
_SENTENCE_COST = 300.0
_DISGUISE_COST = 30.0
_DISGUISES = 8

# Total sample weight of the obfuscated examples during calibration, where one text has weight 1.
_AUGMENTATION_WEIGHT = 10

# Maximum number of SVM fits, and of worst margin violators added to the working set per fit.
_FITS, _SENTENCES_PER_FIT = 4, 2000

# Prior calibration coefficients: a harmless text scores 0.02, and one whose worst sentence lies on
# the toxic margin scores 0.9. The ridge penalty shrinks the fitted coefficients towards this prior.
_PRIOR_CURVE = np.array([-4.0, 5.6, 0.0])
_RIDGE = 0.3


class ToxicityModel(NamedTuple):
    """A fitted SVM, stored as one weight per landmark, and its calibration coefficients."""

    kernel: LandmarkKernel
    weights: np.ndarray
    curve: np.ndarray

    def scores(self, texts: pa.Array, word_cache: dict[str, float]) -> np.ndarray:
        """Score each text from 0 to 1. ``word_cache`` stores each word's margin contribution."""
        sentences = split_sentences(texts)
        uncached = [word for word in sentences.words if word not in word_cache]
        word_cache.update(
            zip(uncached, self.kernel.weighted_sums(uncached, self.weights).tolist())
        )
        word_scores = np.fromiter(map(word_cache.get, sentences.words), float)
        return _sigmoid(_calibration_features(sentences, word_scores) @ self.curve)


def fit_model(
    texts: pa.Array, is_toxic: np.ndarray, max_landmarks: int
) -> ToxicityModel:
    """Fit a toxicity model to the labelled texts, using at most ``max_landmarks`` landmarks."""
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(LandmarkKernel([]), np.zeros(0), _PRIOR_CURVE)
    sentences = split_sentences(texts)
    in_toxic_text = is_toxic[sentences.text_no]
    toxic_ids = _select_toxic_words(sentences, is_toxic)[: max_landmarks // 2]
    similarity = LandmarkKernel(sentences.words[toxic_ids]).weighted_sums(
        sentences.words, np.ones(len(toxic_ids))
    )
    clean_ids = np.unique(sentences.word_no[~in_toxic_text[sentences.sentence_no]])
    clean_ids = np.setdiff1d(clean_ids, toxic_ids)
    hard_negatives = clean_ids[np.argsort(-similarity[clean_ids], kind="stable")]
    kernel = LandmarkKernel(
        sentences.words[np.append(toxic_ids, hard_negatives)[:max_landmarks]]
    )

    has_toxic_word = (
        sentences.sums(np.isin(np.arange(len(sentences.words)), toxic_ids)) > 0
    )
    sentence_labels = np.where(in_toxic_text, has_toxic_word, -1)
    obfuscations = split_sentences(
        pa.array(_generate_obfuscations(sentences.words[toxic_ids]), pa.string())
    )
    weights = _train_with_working_set(kernel, sentences, sentence_labels, obfuscations)

    features = np.vstack(
        [
            _calibration_features(
                examples, kernel.weighted_sums(examples.words, weights)
            )
            for examples in (sentences, obfuscations)
        ]
    )
    aug_labels = np.ones(len(features) - len(texts))
    sample_weights = np.append(
        np.ones(len(texts)), aug_labels * _AUGMENTATION_WEIGHT / max(1, len(aug_labels))
    )
    return ToxicityModel(
        kernel,
        weights,
        _fit_calibration_curve(
            features, np.append(is_toxic, aug_labels), sample_weights
        ),
    )


def _calibration_features(
    sentences: TokenizedSentences, word_scores: np.ndarray
) -> np.ndarray:
    """Return the intercept, log-scaled top sentence score and toxic sentence density per text."""
    sentence_scores = sentences.sums(word_scores).clip(min=0)
    text_starts = np.flatnonzero(run_start_mask(sentences.text_no))
    toxic_counts = np.add.reduceat((sentence_scores - 0.5).clip(0, 1), text_starts)
    word_counts = np.add.reduceat(np.bincount(sentences.sentence_no), text_starts)
    log_max_scores = np.log1p(np.maximum.reduceat(sentence_scores, text_starts))
    return np.stack(
        [
            np.ones(len(text_starts)),
            log_max_scores,
            np.sqrt(100 * toxic_counts / (word_counts + 100)),
        ],
        axis=1,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_calibration_curve(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression, using a Hessian upper bound so that every step lowers the loss."""
    coefs = _PRIOR_CURVE
    hessian_bound = (features.T * sample_weights) @ features / 4 + _RIDGE * np.eye(
        len(coefs)
    )
    inverse_bound = np.linalg.inv(hessian_bound)
    while True:
        residuals = sample_weights * (_sigmoid(features @ coefs) - is_toxic)
        step = inverse_bound @ (residuals @ features + _RIDGE * (coefs - _PRIOR_CURVE))
        coefs = coefs - step
        if np.abs(step).max() < 1e-4:
            return coefs


def _train_with_working_set(
    kernel: LandmarkKernel,
    sentences: TokenizedSentences,
    sentence_labels: np.ndarray,
    obfuscations: TokenizedSentences,
) -> np.ndarray:
    """Train the SVM on a growing working set of margin violators, ignoring sentences labelled 0."""
    nystrom = kernel.nystrom_map()
    features = (
        _compute_kernel_rows(kernel, obfuscations, np.arange(len(obfuscations.text_no)))
        @ nystrom
    )
    labels = np.ones(len(features))
    costs = np.full(len(features), _DISGUISE_COST)
    is_candidate = sentence_labels != 0
    margins = np.full(len(sentence_labels), -1.0)
    weights = np.zeros(len(kernel.landmarks))
    # Most kernel values are too small to affect sentence selection, so drop them to save memory.
    word_ids, landmark_ids, values = map(
        np.concatenate, zip(*kernel.values(sentences.words, above=1e-3))
    )
    for _ in range(_FITS):
        slack = (1 - sentence_labels * margins) * is_candidate
        hardest_ids = np.argsort(-slack, kind="stable")[:_SENTENCES_PER_FIT]
        if not len(new_ids := np.sort(hardest_ids[slack[hardest_ids] > 0.1])):
            break
        is_candidate[new_ids] = False
        features = np.vstack(
            [features, _compute_kernel_rows(kernel, sentences, new_ids) @ nystrom]
        )
        labels = np.append(labels, sentence_labels[new_ids])
        costs = np.append(costs, np.full(len(new_ids), _SENTENCE_COST))
        weights = nystrom @ fit_svm(features, labels, costs)
        word_scores = np.bincount(
            word_ids, weights[landmark_ids] * values, len(sentences.words)
        )
        margins = sentences.sums(word_scores) - 1
    return weights


def _compute_kernel_rows(
    kernel: LandmarkKernel, sentences: TokenizedSentences, sentence_ids: np.ndarray
) -> np.ndarray:
    """Return the sentence-by-landmark kernel matrix. ``sentence_ids`` must be sorted ascending."""
    token_ids = np.flatnonzero(np.isin(sentences.sentence_no, sentence_ids))
    token_rows = sentence_ids.searchsorted(sentences.sentence_no[token_ids])
    matrix = np.zeros((len(sentence_ids), len(kernel.landmarks)))
    for token_idx, landmark_ids, values in kernel.values(
        sentences.words[sentences.word_no[token_ids]]
    ):
        np.add.at(matrix, (token_rows[token_idx], landmark_ids), values)
    return matrix


def _select_toxic_words(
    sentences: TokenizedSentences, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the IDs of words significantly associated with toxic texts, most significant first."""
    word_ids = sentences.word_no.astype(np.int64)
    text_ids = sentences.text_no[sentences.sentence_no]
    # Duplicates are not independent evidence: count a word once per text and once per trigram
    # context, and skip long texts that mostly duplicate earlier ones.
    is_new_trigram = np.zeros(len(word_ids), bool)
    trigram_ids = distinct(word_ids, np.roll(word_ids, 1), np.roll(word_ids, -1))[1]
    is_new_trigram[np.unique(trigram_ids, return_index=True)[1]] = True
    is_duplicate = np.bincount(text_ids, ~is_new_trigram) > np.maximum(
        32, np.bincount(text_ids, is_new_trigram)
    )
    token_ids = np.flatnonzero(is_new_trigram & ~is_duplicate[text_ids])
    token_ids = token_ids[distinct(word_ids[token_ids], text_ids[token_ids])[0]]

    doc_freq = np.bincount(word_ids[token_ids], minlength=len(sentences.words)).clip(
        min=1
    )
    toxic_freq = np.bincount(
        word_ids[token_ids], is_toxic[text_ids[token_ids]], len(sentences.words)
    )
    base_rate = (toxic_freq.sum() + 1) / (len(token_ids) + 2)
    log_likelihood_ratio = sum(
        observed * np.log(observed.clip(min=1) / (doc_freq * rate))
        for observed, rate in (
            (toxic_freq, base_rate),
            (doc_freq - toxic_freq, 1 - base_rate),
        )
    )
    # Correct for multiple comparisons using the number of words that are at least as frequent.
    num_comparisons = np.cumsum(np.bincount(doc_freq)[::-1])[::-1][doc_freq]
    odds_ratio = (
        toxic_freq / base_rate / ((doc_freq - toxic_freq + 0.1) / (1 - base_rate))
    )
    significant_ids = np.flatnonzero(
        (log_likelihood_ratio > np.log(num_comparisons)) & (odds_ratio > 20)
    )
    return significant_ids[
        np.argsort(-log_likelihood_ratio[significant_ids], kind="stable")
    ]


def _generate_obfuscations(words: np.ndarray) -> list[str]:
    rng = np.random.default_rng(0)
    alphabet = string.ascii_lowercase + string.digits
    return [
        word[:pos] + alphabet[rng.integers(len(alphabet))] + word[pos:]
        for word in words
        for pos in np.linspace(1, len(word) - 1, _DISGUISES).round().astype(int)
    ]
