"""Block storage and shuffles for operators that need a key for every word or byte of a corpus.

One Spark row per key would take many times the space of the corpus. Instead, a row holds either a
block of texts or all of one block's keys in one key range, as a compressed array. Spark still does
all partitioning, shuffling and joining. Keys are deduplicated within each block, so even a hot key
reaches its range at most once per block.

The number of ranges grows with the corpus, which leaves a block with fewer keys per range. To avoid
many small rows, each sender is limited to :data:`FAN_OUT` receivers. Keys are routed over as many
hops as that requires, through *relays* that merge the messages of many senders for one *range
group* (a set of consecutive ranges).

Larger blocks and ranges produce fewer, larger rows; scale them with executor memory.
"""

from __future__ import annotations

import itertools
import math
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.steps import (
    materialize_step,
    materialize_step_with_metrics,
    rebatch_by_bytes,
    choose_shuffle_partitions,
)
from tracelake.scratch import release

BLOCK_BYTES = 2 << 20
KEYS_PER_RANGE = 1 << 20
KEY_BITS = 48
FAN_OUT = 1 << 13

BlockRow = dict[str, Any]

# Payload header: number of columns, number of delta-encoded columns, and column length.
_PAYLOAD_HEADER_FORMAT = "<HHI"

# A block's request to, or response from, one range or range group. Pass-through metadata
# (``ExchangeRequest.notes``) uses negative range ids.
_MESSAGE_SCHEMA = "block long, range long, payload binary"


class BlockTable(NamedTuple):
    """A materialized table of blocks, with its block count and total text size in bytes."""

    table: DataFrame
    count: int
    size: int


class ExchangeRequest(NamedTuple):
    """A block's request: records as ``columns``, and each record's range id in ascending order.

    ``notes`` holds metadata arrays that are returned unchanged with the responses.
    """

    ranges: np.ndarray
    columns: np.ndarray
    notes: Sequence[np.ndarray] = ()


class ExchangeResponses(NamedTuple):
    """The materialized responses of :func:`exchange_by_range` and each range's reported size."""

    table: DataFrame
    sizes: dict[int, int]

    def by_block(self) -> DataFrame:
        """Group the responses into ``(block, replies)`` rows for :func:`read_responses`."""
        sorted_responses = F.sort_array(F.collect_list(F.struct("range", "payload")))
        return self.table.groupBy("block").agg(sorted_responses.alias("replies"))


def pack_blocks(df: DataFrame, block_bytes: int = BLOCK_BYTES) -> BlockTable:
    """Pack consecutive ``(id, content)`` rows into materialized blocks of about ``block_bytes``.

    A row is never split across blocks.
    """

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, "content", block_bytes):
            contents = chunk["content"].to_pylist()
            yield pa.record_batch(
                {
                    "ids": [chunk["id"].to_pylist()],
                    "ends": [np.cumsum([len(content) for content in contents])],
                    "content": [_compress(b"".join(contents))],
                }
            )

    id_type = df.schema["id"].dataType.simpleString()
    packed_df = df.select("id", "content").mapInArrow(
        pack_partition, f"ids array<{id_type}>, ends array<long>, content binary"
    )
    blocks_df, metrics = materialize_step_with_metrics(
        packed_df.withColumn("block", F.monotonically_increasing_id()),
        count=F.count("*"),
        size=F.sum(F.element_at("ends", -1)),
    )
    return BlockTable(blocks_df, metrics["count"], metrics["size"] or 0)


def read_block(row: BlockRow) -> tuple[bytes, np.ndarray]:
    """Return a block's concatenated texts and their offsets, from 0 to the total length."""
    offsets = np.array([0, *row["ends"]])
    return _decompress(row["content"], int(offsets[-1])), offsets


def map_blocks(
    blocks_df: DataFrame,
    block_fn: Callable[[BlockRow], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``block_fn`` to each block and return the rows it yields."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from block_fn(batch.slice(i, 1).to_pylist()[0])

    return blocks_df.mapInArrow(map_partition, schema)


def choose_range_count(blocks_df: DataFrame, key_count: int, range_keys: int) -> int:
    """Choose a range count that bounds range size and fills the cluster, avoiding tiny ranges."""
    return max(
        1,
        min(
            choose_shuffle_partitions(blocks_df, key_count, range_keys),
            math.ceil(4 * key_count / range_keys),
        ),
    )


def exchange_by_range(
    blocks_df: DataFrame,
    range_count: int,
    request_fn: Callable[[BlockRow], ExchangeRequest],
    response_fn: Callable[[np.ndarray], np.ndarray],
) -> ExchangeResponses:
    """Shuffle records by range and materialize the integer ``response_fn`` returns for each."""
    hops = next(hops for hops in itertools.count(1) if FAN_OUT**hops >= range_count)
    fan_out = math.ceil(range_count ** (1 / hops))

    senders_df, outbound_hops = blocks_df, []
    for hops_left in reversed(range(1, hops)):
        width = fan_out**hops_left
        route_fn = partial(_route_to_range_groups, request_fn, width)
        messages_df = materialize_step(
            map_blocks(senders_df, route_fn, _MESSAGE_SCHEMA), packed=True
        )
        outbound_hops.append((messages_df, width))
        senders_df = _assign_relays(messages_df, width, range_count)
        request_fn = _merge_relay_requests

    responses_df, sizes = _query_ranges(
        senders_df, range_count, request_fn, response_fn
    )
    for messages_df, width in reversed(outbound_hops):
        relay_responses = ExchangeResponses(responses_df, sizes)
        routed_df = map_blocks(
            relay_responses.by_block(),
            partial(_route_relay_responses, width),
            _MESSAGE_SCHEMA,
        )
        responses_df = materialize_step(
            routed_df.union(messages_df.filter(F.col("range") < 0)), packed=True
        )
        release(relay_responses.table, messages_df)
    return ExchangeResponses(responses_df, sizes)


def _build_messages(block_id: int, request: ExchangeRequest) -> pa.RecordBatch:
    ranges, columns, metadata = request
    starts = np.flatnonzero(run_start_mask(ranges))
    parts = [
        *(array[None] for array in metadata),
        *np.split(columns, starts, axis=1)[1:],
    ]
    return pa.record_batch(
        {
            "block": np.full(len(parts), block_id),
            "range": np.concatenate([np.arange(-len(metadata), 0), ranges[starts]]),
            "payload": pa.array(map(_pack_columns, parts), pa.binary()),
        }
    )


def _route_to_range_groups(
    request_fn: Callable[[BlockRow], ExchangeRequest], width: int, row: BlockRow
) -> Iterator[pa.RecordBatch]:
    """Emit one message per group of ``width`` ranges, tagging each record with its range id."""
    ranges, columns, metadata = request_fn(row)
    yield _build_messages(
        row["block"],
        ExchangeRequest(ranges // width, np.vstack([ranges, columns]), metadata),
    )


def _assign_relays(messages_df: DataFrame, width: int, range_count: int) -> DataFrame:
    """Group messages by relay into ``(block, parcels)`` rows.

    A range group has one relay per range, so each relay is about the size of a range.
    """
    relay_id = F.col("range") * width + F.pmod(F.xxhash64("block"), width)
    return (
        messages_df.filter(F.col("range") >= 0)
        .select(relay_id.alias("block"), F.struct("block", "payload").alias("parcel"))
        .repartition(range_count, "block")
        .groupBy("block")
        # Sort for determinism, so a retried task sends exactly what the lost attempt did.
        .agg(F.sort_array(F.collect_list("parcel")).alias("parcels"))
    )


def _merge_relay_requests(relay: BlockRow) -> ExchangeRequest:
    """Merge a relay's records in range order, with metadata to route the responses back."""
    sender_ids = np.array([message["block"] for message in relay["parcels"]])
    parts = [_unpack_columns(message["payload"]) for message in relay["parcels"]]
    ends = np.cumsum([part.shape[1] for part in parts])
    records = np.concatenate(parts, axis=1)
    order = np.argsort(records[0], kind="stable")
    return ExchangeRequest(
        records[0, order], records[1:].take(order, axis=1), [order, sender_ids, ends]
    )


def _route_relay_responses(width: int, relay: BlockRow) -> Iterator[pa.RecordBatch]:
    results, ranges, (order, sender_ids, ends) = _unpack_responses(relay)
    ranges = [
        np.broadcast_to(range_ids, part.shape)
        for range_ids, part in zip(ranges, results)
    ]
    responses = np.empty((2, len(order)), np.int64)
    responses[:, order] = np.concatenate(results), np.concatenate(ranges)
    yield pa.record_batch(
        {
            "block": sender_ids,
            "range": np.full(len(sender_ids), relay["block"] // width),
            "payload": [
                _pack_columns(part) for part in np.split(responses, ends[:-1], axis=1)
            ],
        }
    )


def _query_ranges(
    senders_df: DataFrame,
    range_count: int,
    request_fn: Callable[[BlockRow], ExchangeRequest],
    response_fn: Callable[[np.ndarray], np.ndarray],
) -> ExchangeResponses:
    """Run the final hop and return the responses for that hop's senders."""

    def process_requests(requests: pa.Table) -> pa.Table:
        payloads, size = requests["payload"], 0
        if requests["range"][0].as_py() >= 0:
            columns = [_unpack_columns(payload.as_py()) for payload in payloads]
            ends = np.cumsum([part.shape[1] for part in columns])
            columns = np.concatenate(columns, axis=1)
            results = response_fn(columns)
            payloads = pa.array(
                [_pack_columns(part[None]) for part in np.split(results, ends[:-1])]
            )
            size = int(results.max()) + 1
        return pa.table(
            {
                "block": requests["block"],
                "range": requests["range"],
                "payload": payloads,
                "size": np.full(len(payloads), size),
            }
        )

    # One task per range. Metadata messages have negative range ids, and each forms its own group.
    sender_hash = F.when(F.col("range") < 0, F.xxhash64("block"))
    partition_id = F.pmod(F.coalesce(sender_hash, "range"), range_count).cast("int")
    responses_df = (
        map_blocks(
            senders_df,
            lambda row: [_build_messages(row["block"], request_fn(row))],
            _MESSAGE_SCHEMA,
        )
        .withColumns({"sender": sender_hash, "task": partition_id})
        .repartitionById(range_count, "task")
        .groupBy("task", "range", "sender")
        .applyInArrow(process_requests, f"{_MESSAGE_SCHEMA}, size long")
    )
    sizes = F.collect_set(F.array("range", "size"))
    materialized_df, metrics = materialize_step_with_metrics(
        responses_df, packed=True, sizes=sizes
    )
    return ExchangeResponses(
        materialized_df,
        {range_id: size for range_id, size in metrics["sizes"] if range_id >= 0},
    )


def read_responses(
    row: BlockRow, offsets: np.ndarray | None = None
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a block's responses in request order, and its pass-through metadata.

    If ``offsets`` is given, each response is shifted by the offset of its range.
    """
    results, ranges, metadata = _unpack_responses(row)
    if offsets is not None:
        results = [
            part + offsets[range_ids] for part, range_ids in zip(results, ranges)
        ]
    return np.concatenate([np.zeros(0, np.int64), *results]), metadata


def _unpack_responses(row: BlockRow) -> tuple[list[np.ndarray], list, list[np.ndarray]]:
    """Return each message's results, its range id (one per result if relayed), and the metadata."""
    results, ranges, metadata = [], [], []
    for response in row["replies"] or ():
        values, *relayed_ranges = _unpack_columns(response["payload"])
        if response["range"] < 0:
            metadata.append(values)
        else:
            results.append(values)
            ranges.append(relayed_ranges[0] if relayed_ranges else response["range"])
    return results, ranges, metadata


def count_keys(
    blocks: BlockTable,
    key_fn: Callable[[BlockRow], np.ndarray],
    bytes_per_key: int,
    range_keys: int,
) -> ExchangeResponses:
    """Count each key's occurrences across all blocks. Keys are :data:`KEY_BITS`-bit hashes."""
    range_count = choose_range_count(
        blocks.table, blocks.size // bytes_per_key, range_keys
    )

    def build_request(row: BlockRow) -> ExchangeRequest:
        keys, counts = np.unique(key_fn(row), return_counts=True)
        return ExchangeRequest(
            keys // (2**KEY_BITS // range_count + 1), np.stack([keys, counts])
        )

    def sum_counts(columns: np.ndarray) -> np.ndarray:
        _, key_idx = distinct(columns[0])
        return np.bincount(key_idx, columns[1]).astype(np.int64)[key_idx]

    return exchange_by_range(blocks.table, range_count, build_request, sum_counts)


def read_key_counts(row: BlockRow, keys: np.ndarray) -> np.ndarray:
    """Return the global count from :func:`count_keys` for each of the block's ``keys``."""
    return read_responses(row)[0][distinct(keys)[1]]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def distinct(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an index for each distinct record, in sorted order, and every record's dense rank."""
    if not len(columns[0]):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Pack the columns into one 64-bit key, which sorts far faster than multiple columns.
    key, key_bits = _shift_to_zero(columns[0])
    for column, bits in map(_shift_to_zero, columns[1:]):
        if key_bits + bits > 63:
            key, key_bits = _dense_rank(key)
        if key_bits + bits > 63:
            column, bits = _dense_rank(column)
        key <<= bits
        key |= column
        key_bits += bits
    index_bits = len(key).bit_length()
    if key_bits + index_bits > 63:
        order = np.argsort(key)
        key = key[order]
    else:
        key <<= index_bits
        key |= np.arange(len(key))
        key.sort()
        order = key & (2**index_bits - 1)
        key >>= index_bits
    is_run_start = run_start_mask(key)
    ranks = is_run_start.astype(np.int64)
    ranks[0] = 0
    key[order] = np.cumsum(ranks, out=ranks)
    return order[is_run_start], key


def _shift_to_zero(values: np.ndarray) -> tuple[np.ndarray, int]:
    values = np.subtract(values, values.min(), dtype=np.int64)
    return values, int(values.max()).bit_length()


def _dense_rank(values: np.ndarray) -> tuple[np.ndarray, int]:
    unique_idx, ranks = distinct(values)
    return ranks, len(unique_idx).bit_length()


def _pack_columns(columns: np.ndarray) -> bytes:
    """Split integer columns into byte planes and compress them.

    Leading columns that are mostly ascending are delta- and zigzag-encoded. The rest are not,
    because deltas would only increase their bit width.
    """
    column_count, length = columns.shape
    is_decrease = np.diff(columns[:, :128]) < 0
    delta_column_count = [
        *(4 * is_decrease.sum(axis=1) > is_decrease.shape[1]),
        True,
    ].index(True)
    values = columns.astype(np.int64, order="C")
    deltas = values[:delta_column_count]
    base_values = values[:delta_column_count, :1].sum(axis=1)
    deltas[:, 1:] -= columns[:delta_column_count, :-1]
    deltas[:, :1] = 0
    signs = deltas >> 63
    deltas <<= 1
    deltas ^= signs
    used_bits = np.bitwise_or.reduce(values, axis=1)
    planes = _byte_planes(values)[used_bits[:, None].view(np.uint8) > 0]
    header = struct.pack(
        _PAYLOAD_HEADER_FORMAT, column_count, delta_column_count, length
    )
    return b"".join(
        [
            header,
            base_values.tobytes(),
            used_bits.tobytes(),
            _compress(planes.tobytes()),
        ]
    )


def _unpack_columns(payload: bytes) -> np.ndarray:
    column_count, delta_column_count, length = struct.unpack_from(
        _PAYLOAD_HEADER_FORMAT, payload
    )
    header_words = np.frombuffer(
        payload, np.uint64, 1 + delta_column_count + column_count
    )
    is_used = header_words[1 + delta_column_count :, None].view(np.uint8) > 0
    content = _decompress(
        payload[header_words.nbytes :], np.count_nonzero(is_used) * length
    )
    values = np.zeros((column_count, length), np.uint64)
    _byte_planes(values)[is_used] = np.frombuffer(content, np.uint8).reshape(
        is_used.sum(), length
    )
    deltas = values[:delta_column_count]
    signs = -(deltas & 1)
    deltas >>= 1
    deltas ^= signs
    deltas[:, :1] = header_words[1 : 1 + delta_column_count, None]
    np.cumsum(deltas, axis=1, out=deltas)
    return values.view(np.int64)


def _byte_planes(columns: np.ndarray) -> np.ndarray:
    return columns[:, :, None].view(np.uint8).transpose(0, 2, 1)


def _compress(content: bytes) -> bytes:
    return pa.Codec("zstd", 1).compress(content, asbytes=True)


def _decompress(content: bytes, size: int) -> bytes:
    return pa.Codec("zstd").decompress(content, size, asbytes=True)
