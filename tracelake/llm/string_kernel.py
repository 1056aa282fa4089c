"""A gap-weighted subsequence kernel, its Nystrom features, and an SVM trained on them.

Two words are similar if they share many short subsequences, each down-weighted by the number of
characters it skips (Lodhi et al., 2002). An inserted character therefore only weakens a match. The
kernel between two sentences is the sum of the kernel values between their words.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np

from tracelake.llm.blocks import distinct, run_start_mask

_LENGTH, _MOST_SKIPPED, _DECAY = 4, 2, 0.9

# The normalized kernel is raised to this power so that weak similarities do not accumulate.
_KERNEL_DEGREE = 3

_WORDS_AT_ONCE = 2048
_CODE_BITS = 44
_FILTER_BITS = 20

# Offsets of a subsequence's remaining characters relative to its first character.
_SUBSEQUENCE_OFFSETS = list(
    itertools.combinations(range(1, _LENGTH + _MOST_SKIPPED), _LENGTH - 1)
)


class LandmarkKernel:
    """Evaluates the kernel between arbitrary words and a fixed set of landmarks."""

    def __init__(self, landmarks: Sequence[str]):
        self.landmarks = list(landmarks)
        landmark_ids, hashes, weights = _subsequence_features(self.landmarks)
        order = np.argsort(hashes)
        self._landmark = landmark_ids[order]
        self._code = hashes[order]
        self._weight = weights[order]
        self._may_occur = np.zeros(2**_FILTER_BITS, bool)
        self._may_occur[hashes >> (_CODE_BITS - _FILTER_BITS)] = True

    def values(
        self, words: Sequence[str], above: float = 0.0
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of ``(word_ids, landmark_ids, values)`` for values exceeding ``above``."""
        for start in range(0, len(words), _WORDS_AT_ONCE):
            word_ids, hashes, weights = _subsequence_features(
                words[start : start + _WORDS_AT_ONCE]
            )
            word_rows = np.flatnonzero(
                self._may_occur[hashes >> (_CODE_BITS - _FILTER_BITS)]
            )
            low, high = (
                self._code.searchsorted(hashes[word_rows], side)
                for side in ("left", "right")
            )
            word_rows, landmark_rows = word_rows.repeat(
                high - low
            ), _expand_index_ranges(low, high)
            word_ids = word_ids[word_rows]
            landmark_ids = self._landmark[landmark_rows]
            first_rows, pair_ids = distinct(word_ids, landmark_ids)
            similarity = (
                np.bincount(pair_ids, weights[word_rows] * self._weight[landmark_rows])
                ** _KERNEL_DEGREE
            )
            first_rows = first_rows[similarity > above]
            yield start + word_ids[first_rows], landmark_ids[first_rows], similarity[
                similarity > above
            ]

    def weighted_sums(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each word's kernel values over all landmarks."""
        sums = np.zeros(len(words))
        for word_ids, landmark_ids, similarity in self.values(words):
            np.add.at(sums, word_ids, weights[landmark_ids] * similarity)
        return sums

    def nystrom_map(self) -> np.ndarray:
        """Return the matrix that projects landmark kernel values to approximate features."""
        gram = np.zeros((len(self.landmarks),) * 2)
        for word_ids, landmark_ids, similarity in self.values(self.landmarks):
            gram[word_ids, landmark_ids] = similarity
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        return eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
            eigenvalues[eigenvalues > 1e-8]
        )


def fit_svm(features: np.ndarray, labels: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Fit SVM weights by Newton's method, with squared hinge loss and a fixed bias of -1.

    ``labels`` are +1 or -1. The bias places inputs that match no landmark on the non-toxic margin.
    """

    def compute_slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(0, 1 - labels * (features @ weights - 1))

    def compute_loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ compute_slack(weights) ** 2

    weights = np.zeros(features.shape[1])
    while True:
        slack = compute_slack(weights)
        loss = compute_loss(weights)
        support_vectors = features[slack > 0] * np.sqrt(costs[slack > 0, None])
        gradient = weights - (costs * slack * labels) @ features
        step = np.linalg.solve(
            np.eye(len(weights)) + support_vectors.T @ support_vectors, gradient
        )
        while compute_loss(weights - step) > loss:
            step /= 2
        weights = weights - step
        if loss - compute_loss(weights) <= 1e-4 * loss:
            return weights


def _expand_index_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the indices of all ``[start, stop)`` ranges."""
    sizes = stops - starts
    return np.arange(sizes.sum()) + (stops - np.cumsum(sizes)).repeat(sizes)


def _subsequence_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse L2-normalized features as ``(word_ids, hashes, weights)``.

    Each word is wrapped in boundary markers before its subsequences are extracted.
    """
    padded_text = "".join(f"<{word}>" for word in words) + " " * (
        _LENGTH + _MOST_SKIPPED
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    char_word_ids = np.arange(len(words)).repeat(sizes)
    remaining_chars = np.cumsum(sizes)[char_word_ids] - np.arange(len(char_word_ids))
    word_bits = char_word_ids << (_CODE_BITS + 2)

    # Pack each occurrence's word id, subsequence hash and skip count into one integer.
    keys = []
    for offsets in _SUBSEQUENCE_OFFSETS:
        hashes = np.zeros(len(char_word_ids), np.uint64)
        for offset in (0, *offsets):
            hashes += code_points[offset : offset + len(char_word_ids)]
            hashes *= np.uint64(0x9E3779B97F4A7C15)
        num_skipped = offsets[-1] + 1 - _LENGTH
        hashes = (hashes >> (64 - _CODE_BITS)).view(np.int64)
        keys.append(
            (word_bits | hashes << 2 | num_skipped)[remaining_chars > offsets[-1]]
        )
    keys = np.sort(np.concatenate(keys))

    is_first = run_start_mask(keys >> 2)
    weights = np.bincount(np.cumsum(is_first) - 1, (_DECAY ** np.arange(4))[keys & 3])
    word_ids, hashes = np.divmod(keys[is_first] >> 2, 2**_CODE_BITS)
    return (
        word_ids,
        hashes,
        weights / np.sqrt(np.bincount(word_ids, weights * weights))[word_ids],
    )
