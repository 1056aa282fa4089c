"""Hashes and positions of fixed-length sliding byte windows in a block of texts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tracelake.llm.blocks import KEY_BITS, run_start_mask

# Windows are hashed in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 14

_RANDOM_HASH_TABLE = np.random.PCG64(0).random_raw(256 + 64)
_BYTE_HASHES = _RANDOM_HASH_TABLE[:256]
_FACTORS = _RANDOM_HASH_TABLE[256:] | np.uint64(3)


def window_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return a :data:`KEY_BITS`-bit hash for each sliding window of ``window_size`` bytes."""
    hashes = np.empty(max(0, len(data) - window_size + 1), np.uint64)
    for start in range(0, len(hashes), _CHUNK_SIZE):
        chunk = _BYTE_HASHES.take(data[start : start + _CHUNK_SIZE + window_size - 1])
        chunk_hashes = _sliding_window_reduce(chunk, window_size, _mix_hashes)
        np.right_shift(
            chunk_hashes, 64 - KEY_BITS, out=hashes[start : start + _CHUNK_SIZE]
        )
    return hashes.view(np.int64)


def minimizers(
    data: np.ndarray, window_size: int, num_kmers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute minimizer fingerprints, which match for identical windows of ``window_size`` bytes.

    Each window selects the minimum-hash substring among its ``num_kmers`` overlapping k-mers.
    Return the hash of each selected k-mer and the number of consecutive windows that selected it.
    """
    hashes = window_hashes(data, window_size - num_kmers + 1)
    positions = [np.zeros(0, np.int64)]
    run_starts = [np.zeros(0, np.int64)]
    window_count = max(0, len(data) - window_size + 1)
    offsets = np.arange(_CHUNK_SIZE + num_kmers, dtype=np.uint32)
    offset_bits = len(offsets).bit_length()
    for start in range(0, window_count, _CHUNK_SIZE):
        chunk = hashes[start : start + _CHUNK_SIZE + num_kmers - 1]
        # Compare on the low bits so the high bits of selected hashes stay uniformly distributed.
        packed = chunk.astype(np.uint32) << offset_bits | offsets[: len(chunk)]
        minima = _sliding_window_reduce(
            packed, num_kmers, lambda left, right, _: np.minimum(left, right)
        )
        change_points = np.flatnonzero(run_start_mask(minima))
        positions.append(
            start + (minima[change_points] & (2**offset_bits - 1)).astype(np.int64)
        )
        run_starts.append(start + change_points)
    positions = np.concatenate(positions)
    run_starts = np.concatenate(run_starts)
    is_new = run_start_mask(positions)
    return hashes[positions[is_new]], np.diff(run_starts[is_new], append=window_count)


def window_start_mask(text_offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the byte positions where a full window fits within a single text."""
    sizes = np.diff(text_offsets)
    tail_sizes = np.minimum(sizes, window_size - 1)
    return np.tile([True, False], len(sizes)).repeat(
        np.stack([sizes - tail_sizes, tail_sizes], 1).ravel()
    )


def find_flagged_runs(
    flags: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and text-relative start and stop of each run of flagged windows."""
    starts, stops = (
        np.flatnonzero(np.diff(flags, prepend=False, append=False)).reshape(-1, 2).T
    )
    text_no = np.searchsorted(text_offsets, starts, side="right") - 1
    return text_no, starts - text_offsets[text_no], stops - text_offsets[text_no]


def _mix_hashes(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    mixed = left * _FACTORS[step]
    mixed += right
    return mixed


def _sliding_window_reduce(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window with ``combine``, doubling the span covered at each step."""
    span = 1
    for step in range((window_size - 1).bit_length()):
        shift = min(span, window_size - span)
        values = combine(values[:-shift], values[shift:], step)
        span = span + shift
    return values
