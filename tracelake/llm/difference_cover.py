"""Distributed suffix sorting over blocks of text, using the difference-cover algorithm DC3.

DC3 (Kärkkäinen and Sanders, 2003) samples the positions that are 1 or 2 modulo 3, sorts the triples
that start there and names each by its rank. It recurses on the string of names, which orders the
sampled suffixes. Any two suffixes reach sampled positions together within two symbols, so the
remaining ones can be merged in by comparing two symbols and a rank.

Here each sort and each merge is one range-partitioned shuffle, and each block keeps its own slice
of every level's string. Suffixes only need to be ordered by their first ``depth`` symbols. Each
level needs a third of its parent's depth, and the recursion ends once a single triple covers it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tracelake.llm.blocks import (
    BlockRow,
    BlockTable,
    ExchangeRequest,
    ExchangeResponses,
    choose_range_count,
    distinct,
    exchange_by_range,
    map_blocks,
    read_block,
    read_responses,
    run_start_mask,
)
from tracelake.llm.steps import materialize_step
from tracelake.llm.windows import find_flagged_runs, window_hashes, window_start_mask
from tracelake.scratch import release

# Range boundaries are chosen by sampling a few records per range from a subset of the blocks.
_SAMPLES_PER_RANGE = 96
_FEWEST_SAMPLED_BLOCKS = 16
_SAMPLED_SHARE = 0.1

# Fields of a suffix record in the merge: its kind (position modulo 3), its first symbol, the rank
# of the first sampled suffix at or after its position, its second symbol, and the rank of the next
# sampled suffix. Top-level records also carry a hash of the prefix.
_KIND, _FIRST, _NEAR, _SECOND, _FAR, _PREFIX = range(6)


class _RecursionLevel(NamedTuple):
    """One level of the recursion. ``read`` returns a block's symbols and the positions to rank."""

    table: DataFrame
    read: Callable[[BlockRow], tuple[np.ndarray, np.ndarray]]
    length: int
    depth: int
    block_count: int
    range_keys: int

    @property
    def range_count(self) -> int:
        return choose_range_count(self.table, self.length, self.range_keys)

    def reduced(self, table: DataFrame, read: Callable) -> _RecursionLevel:
        length = 2 * self.length // 3
        depth = math.ceil(self.depth / 3)
        return self._replace(table=table, read=read, length=length, depth=depth)


def repeated_prefixes(blocks: BlockTable, length: int, range_keys: int) -> DataFrame:
    """Return ``(id, start, stop)`` runs of suffixes whose first ``length`` bytes occur elsewhere.

    Such suffixes are adjacent in suffix order. Only adjacent prefixes are compared, using a hash
    shuffled with each record, so the collision probability is linear rather than quadratic in the
    text size.
    """
    read_fn = partial(_read_bytes, length)
    top_level = _RecursionLevel(
        blocks.table, read_fn, blocks.size, length, blocks.count, range_keys
    )
    # A byte triple packed into an integer serves as its own name, which avoids the first sort.
    sample_ranks = _rank_suffixes(
        top_level.reduced(blocks.table, partial(_read_byte_triples, length))
    )
    comparisons = _merge_suffixes(top_level, sample_ranks, compare_prefixes=True)

    def find_repeated_runs(row: BlockRow) -> Iterator[pa.RecordBatch]:
        has_duplicate, (record_idx,) = read_responses(row)
        has_duplicate |= np.bincount(record_idx) > 1
        offsets = np.array([0, *row["ends"]])
        is_repeated = window_start_mask(offsets, length)
        is_repeated[np.flatnonzero(is_repeated)] = has_duplicate[record_idx]
        text_idx, starts, stops = find_flagged_runs(is_repeated, offsets)
        yield pa.record_batch(
            {"id": pa.array(row["ids"]).take(text_idx), "start": starts, "stop": stops}
        )

    id_type = blocks.table.schema["ids"].dataType.elementType.simpleString()
    joined_df = blocks.table.drop("content").join(comparisons.by_block(), "block")
    runs_df = materialize_step(
        map_blocks(
            joined_df, find_repeated_runs, f"id {id_type}, start long, stop long"
        )
    )
    release(comparisons.table)
    return runs_df


def _rank_suffixes(level: _RecursionLevel) -> ExchangeResponses:
    """Rank the level's target suffixes by their first ``depth`` symbols."""
    if level.depth <= 3:
        return _rank_triples(level, of_sample=False)
    triple_ranks = _rank_triples(level, of_sample=True)
    triple_ranks_df = materialize_step(triple_ranks.by_block(), packed=True)
    reduced_level = level.reduced(
        triple_ranks_df, partial(_read_ranks, _compute_range_offsets(triple_ranks))
    )
    release(triple_ranks.table)
    sample_ranks = _rank_suffixes(reduced_level)
    release(reduced_level.table)
    return _merge_suffixes(level, sample_ranks)


def _rank_triples(level: _RecursionLevel, of_sample: bool) -> ExchangeResponses:
    """Rank the triples at the sampled positions if ``of_sample``, else at the target positions."""
    read_fn = level.read
    if of_sample:
        level = level._replace(length=2 * level.length // 3)

    def build_records(row: BlockRow) -> tuple[list[np.ndarray], list[np.ndarray]]:
        symbols, positions = read_fn(row)
        if not of_sample:
            return [symbols[shift:][positions] for shift in range(3)], []
        return _sampled_triples(symbols), [
            _required_sample_positions(len(symbols), positions)
        ]

    candidates = _sample_splitter_candidates(level, build_records, width=3)
    splitters = _select_splitters(
        candidates[:, np.lexsort(candidates[::-1])], level.range_count
    )
    return _distributed_sort(
        level,
        build_records,
        range_of=lambda triples: _count_splitters_up_to(triples, splitters),
        answer=lambda triples: distinct(*triples)[1],
    )


def _merge_suffixes(
    level: _RecursionLevel,
    sample_ranks: ExchangeResponses,
    compare_prefixes: bool = False,
) -> ExchangeResponses:
    """Rank all target suffixes.

    With ``compare_prefixes``, instead flag each suffix whose prefix equals an adjacent suffix's.
    """
    read_fn = level.read
    offsets = _compute_range_offsets(sample_ranks)
    depth = level.depth
    ranks_df = sample_ranks.by_block().withColumnRenamed("replies", "ranks")
    level = level._replace(
        table=materialize_step(level.table.join(ranks_df, "block"), packed=True)
    )
    release(sample_ranks.table)

    def build_records(row: BlockRow) -> tuple[list[np.ndarray], list[np.ndarray]]:
        symbols, positions = read_fn(row)
        required_positions = _take_sample_positions(np.arange(len(symbols) - 2))[
            _required_sample_positions(len(symbols), positions)
        ]
        (known_ranks,) = _read_ranks(offsets, {"replies": row["ranks"]})
        ranks = np.zeros(len(symbols), known_ranks.dtype)
        ranks[required_positions] = known_ranks
        # In NumPy, division by a constant is several times faster than modulo.
        kind = (positions - positions // 3 * 3).astype(np.uint8)
        near_rank = ranks[positions + (kind == 0)]
        far_rank = ranks[1:][positions + (kind != 1)]
        columns = [
            kind,
            symbols[positions],
            near_rank,
            symbols[1:][positions],
            far_rank,
        ]
        if compare_prefixes:
            columns.append(window_hashes(symbols, depth)[positions])
        return columns, []

    # Use kind-1 suffixes as splitters: only they compare with every kind by one symbol and rank.
    candidates = _sample_splitter_candidates(
        level, build_records, width=5 + compare_prefixes
    )
    candidates = candidates[:, candidates[_KIND] == 1]
    splitters = _select_splitters(
        candidates[:, np.argsort(candidates[_NEAR])], level.range_count
    )
    if compare_prefixes:
        splitters = splitters[:, run_start_mask(splitters[_PREFIX])]

    def assign_ranges(suffixes: np.ndarray) -> np.ndarray:
        keys_by_kind = np.split(
            suffixes[_FIRST : _NEAR + 1], np.searchsorted(suffixes[_KIND], [1, 2]), 1
        )
        ranges = np.concatenate(
            [
                _count_splitters_up_to(keys, splitters[[_FIRST, rank_field]])
                for keys, rank_field in zip(keys_by_kind, (_FAR, _NEAR, _NEAR))
            ]
        )
        if compare_prefixes:
            # Equal prefixes must share a range, so all that match a splitter go to the one above.
            ranges += suffixes[_PREFIX] == np.append(splitters[_PREFIX], -1)[ranges]
        return ranges

    response_fn = _has_equal_neighbour if compare_prefixes else _compute_merged_ranks
    responses = _distributed_sort(level, build_records, assign_ranges, response_fn)
    release(level.table)
    return responses


def _compute_merged_ranks(suffixes: np.ndarray) -> np.ndarray:
    """Count the smaller suffixes in the range for each suffix, comparing two kinds at a time."""
    idx_by_kind = [np.flatnonzero(suffixes[_KIND] == kind) for kind in range(3)]
    ranks = np.zeros(suffixes.shape[1], np.int64)
    for left_idx, left_key, right_idx, right_key in (
        (idx_by_kind[0], [_FIRST, _NEAR], idx_by_kind[1], [_FIRST, _FAR]),
        (idx_by_kind[1], [_NEAR], idx_by_kind[2], [_NEAR]),
        (
            idx_by_kind[2],
            [_FIRST, _SECOND, _FAR],
            idx_by_kind[0],
            [_FIRST, _SECOND, _FAR],
        ),
    ):
        unique_idx, key_ranks = distinct(
            *(
                np.concatenate(
                    [suffixes[left_field][left_idx], suffixes[right_field][right_idx]]
                )
                for left_field, right_field in zip(left_key, right_key)
            )
        )
        left_ranks, right_ranks = key_ranks[: len(left_idx)], key_ranks[len(left_idx) :]
        total_counts, left_counts = (
            np.bincount(r, minlength=len(unique_idx)) for r in (key_ranks, left_ranks)
        )
        ranks[left_idx] += (np.cumsum(total_counts) - total_counts)[left_ranks]
        ranks[right_idx] += (np.cumsum(left_counts) - left_counts)[right_ranks]
    return ranks


def _has_equal_neighbour(suffixes: np.ndarray) -> np.ndarray:
    order = np.argsort(_compute_merged_ranks(suffixes))
    equals_previous = ~run_start_mask(suffixes[_PREFIX][order])
    has_duplicate = np.empty(len(order), np.int64)
    has_duplicate[order] = equals_previous | np.roll(equals_previous, -1)
    return has_duplicate


def _distributed_sort(
    level: _RecursionLevel, records_fn: Callable, range_of: Callable, answer: Callable
) -> ExchangeResponses:
    """Sort and deduplicate each block's records, shuffle them by range, and return responses."""

    def build_request(row: BlockRow) -> ExchangeRequest:
        columns, metadata = records_fn(row)
        unique_idx, record_idx = distinct(*columns[:3])
        if len(columns) > _PREFIX:
            is_new_prefix = run_start_mask(columns[_PREFIX][unique_idx])
            unique_idx, record_idx = (
                unique_idx[is_new_prefix],
                (np.cumsum(is_new_prefix) - 1)[record_idx],
            )
        unique_records = np.stack(
            [column[unique_idx] for column in columns], dtype=np.int64
        )
        ranges = range_of(unique_records)
        if (ranges[1:] >= ranges[:-1]).all():
            return ExchangeRequest(ranges, unique_records, [record_idx, *metadata])
        order = np.argsort(ranges, kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return ExchangeRequest(
            ranges[order],
            unique_records.take(order, axis=1),
            [inverse_order[record_idx], *metadata],
        )

    return exchange_by_range(level.table, level.range_count, build_request, answer)


def _sample_splitter_candidates(
    level: _RecursionLevel, records_fn: Callable, width: int
) -> np.ndarray:
    """Sample a few records per range as candidates for the range boundaries."""
    block_fraction = min(
        1.0, max(_SAMPLED_SHARE, _FEWEST_SAMPLED_BLOCKS / max(level.block_count, 1))
    )
    record_fraction = min(
        1.0,
        _SAMPLES_PER_RANGE * level.range_count / max(block_fraction * level.length, 1),
    )

    def sample_block(row: BlockRow) -> Iterator[pa.RecordBatch]:
        columns, _ = records_fn(row)
        rng = np.random.default_rng(row["block"])
        record_count = len(columns[0])
        sample_idx = rng.integers(
            record_count, size=rng.binomial(record_count, record_fraction)
        )
        samples = np.stack([column[sample_idx] for column in columns], dtype=np.int64)
        yield pa.record_batch({f"c{i}": column for i, column in enumerate(samples)})

    schema = ", ".join(f"c{i} long" for i in range(width))
    candidates = map_blocks(
        level.table.sample(block_fraction, seed=0), sample_block, schema
    ).toArrow()
    return np.stack([column.to_numpy() for column in candidates.columns])


def _select_splitters(records: np.ndarray, range_count: int) -> np.ndarray:
    quantile_idx = np.unique(np.arange(range_count) * records.shape[1] // range_count)
    return records[:, quantile_idx[1:]]


def _count_splitters_up_to(records: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """For each of the sorted ``records``, count the ``splitters`` less than or equal to it."""
    # Vectorized binary search for all splitters at once, which reads only the probed records.
    insertion_points = np.zeros(splitters.shape[1], np.int64)
    record_count = records.shape[1]
    field_weights = 2 ** np.arange(len(records))[::-1]
    for bit in reversed(range(record_count.bit_length())):
        probes = np.minimum(insertion_points + 2**bit, record_count)
        is_less = field_weights @ np.sign(records[:, probes - 1] - splitters) < 0
        insertion_points[is_less] = probes[is_less]
    range_sizes = np.diff(np.sort(insertion_points), prepend=0, append=record_count)
    return np.arange(len(range_sizes)).repeat(range_sizes)


def _compute_range_offsets(ranks: ExchangeResponses) -> np.ndarray:
    """Return the offset that converts each range's local ranks to global ranks."""
    return np.cumsum(
        [0, *(ranks.sizes.get(i, 0) for i in range(max(ranks.sizes, default=0)))]
    )


def _read_ranks(offsets: np.ndarray, row: BlockRow) -> tuple[np.ndarray, ...]:
    ranks, (record_idx, *metadata) = read_responses(row, offsets)
    # Rank lookups are random access, so use the smallest dtype to fit more in the CPU cache.
    return (
        ranks.astype(np.min_scalar_type(-1 - ranks.max(initial=0)))[record_idx],
        *metadata,
    )


def _read_bytes(length: int, row: BlockRow) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's zero-padded bytes and the positions of the suffixes to rank.

    Only suffixes with at least ``length`` bytes in their own text are ranked, so no separator is
    needed. The padding keeps comparisons at every level within the block.
    """
    content, offsets = read_block(row)
    symbols = np.frombuffer(content + bytes(8 * length + 8), np.uint8)
    return symbols, np.flatnonzero(window_start_mask(offsets, length))


def _read_byte_triples(length: int, row: BlockRow) -> tuple[np.ndarray, np.ndarray]:
    symbols, positions = _read_bytes(length, row)
    first, second, third = _sampled_triples(symbols.astype(np.int32))
    return first << 16 | second << 8 | third, _required_sample_positions(
        len(symbols), positions
    )


def _take_sample_positions(values: np.ndarray) -> np.ndarray:
    """Return the values at the sampled positions, in the order of the reduced string."""
    return np.concatenate([values[1::3], values[2::3]])


def _sampled_triples(symbols: np.ndarray) -> list[np.ndarray]:
    return [
        _take_sample_positions(symbols[shift : len(symbols) - 2 + shift])
        for shift in range(3)
    ]


def _required_sample_positions(length: int, positions: np.ndarray) -> np.ndarray:
    """Return the reduced-string indices that must be ranked to merge suffixes at ``positions``."""
    is_target = np.zeros(length + 2, bool)
    is_target[2:][positions] = True
    is_required = is_target[2:] | is_target[1:-1] | is_target[:-2]
    return np.flatnonzero(_take_sample_positions(is_required[:-2]))
