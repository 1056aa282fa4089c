"""T-occurrence search over one shard's inverted index, using DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

from tracelake.llm.blocks import run_start_mask

# The paper's coefficient for the cost of probing relative to merging.
_PROBE_COST = 0.0085

# Above this many total entries, the short lists are too dense for a heap merge to skip anything.
_MAX_HEAP_ENTRIES = 1024


class InvertedIndex:
    """Maps each token to a posting list: the sorted ids of the sets that contain it.

    Tokens from the same passage usually have identical posting lists, so lists are deduplicated
    and weighted by the number of query tokens that share them.
    """

    def __init__(self, token_sets: Sequence[np.ndarray]):
        tokens = np.concatenate(token_sets)
        order = np.argsort(tokens, kind="stable")
        postings = np.repeat(
            np.arange(len(token_sets)), [len(tokens) for tokens in token_sets]
        )[order]
        starts = np.flatnonzero(run_start_mask(tokens[order]))
        set_hashes = np.random.PCG64(0).random_raw(len(token_sets))
        _, unique_idx, self._list_of = np.unique(
            np.add.reduceat(set_hashes[postings], starts),
            return_index=True,
            return_inverse=True,
        )
        self._tokens = tokens[order[starts]]
        self._lengths = np.diff(starts, append=len(postings))[unique_idx]
        self._lists = [
            postings[start : start + n]
            for start, n in zip(starts[unique_idx], self._lengths)
        ]

    def search(
        self, query: np.ndarray, first_id: int, min_overlaps: np.ndarray
    ) -> np.ndarray:
        """Return the ids of the sets that share enough tokens with ``query``.

        ``min_overlaps[i]`` is the threshold for set ``first_id + i``; other sets are excluded.
        """
        token_idx = np.searchsorted(self._tokens, query).clip(max=len(self._tokens) - 1)
        list_ids, weights = np.unique(
            self._list_of[token_idx[self._tokens[token_idx] == query]],
            return_counts=True,
        )
        threshold = int(min_overlaps.min())
        if weights.sum() < threshold:
            return np.zeros(0, np.int64)

        # Even a match that is in every long list must make up the rest from the short lists.
        longest_first = np.argsort(-self._lengths[list_ids])
        posting_lists = [self._lists[i] for i in list_ids[longest_first]]
        weights = weights[longest_first]
        max_long_weight = min(
            threshold - 1,
            threshold / (_PROBE_COST * math.log2(len(posting_lists[0])) + 1),
        )
        long_count = int(
            np.searchsorted(np.cumsum(weights), max_long_weight, side="right")
        )
        long_weight = int(weights[:long_count].sum())
        candidates, overlaps = _merge_posting_lists(
            posting_lists[long_count:], weights[long_count:], threshold - long_weight
        )

        is_eligible = (candidates >= first_id) & (
            candidates < first_id + len(min_overlaps)
        )
        candidates = candidates[is_eligible]
        slack = (
            overlaps[is_eligible] + long_weight - min_overlaps[candidates - first_id]
        )
        for i in range(long_count):
            if i % 16 == 0:
                candidates = candidates[slack >= 0]
                slack = slack[slack >= 0]
                if not len(candidates):
                    break
            probed = posting_lists[i].take(
                posting_lists[i].searchsorted(candidates), mode="clip"
            )
            slack -= weights[i] * (probed != candidates)
        return candidates[slack >= 0]


def _merge_posting_lists(
    posting_lists: list[np.ndarray], weights: np.ndarray, threshold: int
) -> np.ndarray:
    """Return the entries whose total list weight is at least ``threshold``, and those totals."""
    lengths = [len(postings) for postings in posting_lists]
    if sum(lengths) <= _MAX_HEAP_ENTRIES:
        matches = merge_skip(
            [postings.tolist() for postings in posting_lists],
            weights.tolist(),
            threshold,
        )
        return np.array(list(matches), np.int64).reshape(-1, 2).T
    totals = np.bincount(np.concatenate(posting_lists), weights.repeat(lengths)).astype(
        np.int64
    )
    return np.stack([np.flatnonzero(totals >= threshold), totals[totals >= threshold]])


def merge_skip(
    posting_lists: list[list[int]], weights: list[int], threshold: int
) -> Iterator[tuple[int, int]]:
    """Heap-merge sorted lists, skipping entries whose total weight cannot reach ``threshold``."""
    heap = [(postings[0], i, 0) for i, postings in enumerate(posting_lists)]
    heapq.heapify(heap)
    while heap:
        top, popped, weight = heap[0][0], [], 0
        while heap and (heap[0][0] == top or weight + weights[heap[0][1]] < threshold):
            popped.append(heapq.heappop(heap))
            weight += weights[popped[-1][1]]
        if weight >= threshold:
            yield top, weight
        elif not heap:
            return
        skip_to = top + 1 if weight >= threshold else heap[0][0]
        for _, i, cursor in popped:
            cursor = bisect_left(posting_lists[i], skip_to, cursor)
            if cursor < len(posting_lists[i]):
                heapq.heappush(heap, (posting_lists[i][cursor], i, cursor))
