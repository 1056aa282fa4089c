"""Exact deduplication by comparing full texts in Patricia tries.

1. Each scan task inserts its texts into a trie and picks a *local representative* for each distinct
   text. Only representatives keep their text, so a text with a billion copies is shuffled once per
   trie.
2. Representatives are partitioned by length and content hash. Each partition's trie resolves the
   *owner* of each text, which is its smallest id. The hash is used only for partitioning, never to
   test equality.
3. A trie that exceeds its memory limit spills whole subtrees to the shared scratch directory. They
   are repartitioned and resolved in another pass.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tracelake.llm.corpus import deduplicate_by_id, text_or_empty, select_text_columns
from tracelake.llm.patricia import PatriciaTrie, Terminal
from tracelake.llm.steps import (
    materialize_step_with_metrics,
    rebatch_by_bytes,
    choose_shuffle_partitions,
)

MAX_TRIE_BYTES = 64 << 20

# Matches any run of ASCII whitespace that is not already a single space.
_UNNORMALIZED_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

# ``owner`` is the representative of ``member``. Rows with non-null ``content`` are unresolved.
_ENTRY_SCHEMA = pa.schema(
    {
        "member": pa.int64(),
        "owner": pa.int64(),
        "copies": pa.int64(),
        "content": pa.binary(),
        "digest": pa.string(),
    }
)


def find_exact_duplicates(
    docs: DataFrame, trie_bytes: int = MAX_TRIE_BYTES
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for each document in ``docs``.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
    space; the digest is computed on this normalized text. The smallest ``doc_id`` in each duplicate
    group is kept. Null text is treated as empty, and texts larger than ``trie_bytes`` are still
    compared in full. Null and duplicate ids are handled as in :func:`deduplicate_by_id`, other
    columns are ignored, and empty input returns no rows.
    """
    normalized_text = F.regexp_replace(
        text_or_empty(), _UNNORMALIZED_WHITESPACE_PATTERN, " "
    ).cast("binary")
    entries = deduplicate_by_id(select_text_columns(docs)).select(
        F.col("doc_id").alias("member"),
        F.lit(1).alias("copies"),
        normalized_text.alias("content"),
    )

    def run_trie_pass(df: DataFrame, process_entries) -> tuple[DataFrame, int | None]:
        result = df.select("member", "copies", "content").mapInArrow(
            lambda batches: _to_record_batches(process_entries(_iter_entries(batches))),
            from_arrow_schema(_ENTRY_SCHEMA),
        )
        result, metrics = materialize_step_with_metrics(
            result, unsettled_bytes=F.sum(F.length("content"))
        )
        return result, metrics["unsettled_bytes"]

    local_result, unresolved_bytes = run_trie_pass(
        entries, partial(_deduplicate_locally, limit=trie_bytes)
    )
    result, resolved_dfs = local_result, []
    for seed in itertools.count():
        partitioned = result.where(F.col("content").isNotNull()).repartition(
            choose_shuffle_partitions(result, unresolved_bytes, trie_bytes // 2),
            F.length("content"),
            F.xxhash64("content", F.lit(seed)),
        )
        result, unresolved_bytes = run_trie_pass(
            partitioned, partial(_resolve_owners, limit=trie_bytes)
        )
        resolved_dfs.append(result.where(F.col("digest").isNotNull()))
        if unresolved_bytes is None:
            break

    owners = reduce(DataFrame.unionByName, resolved_dfs)
    representatives = local_result.select("member", "owner").toDF("doc_id", "member")
    return representatives.join(owners, "member").select(
        "doc_id",
        F.col("owner").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("doc_id") == F.col("owner")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def _deduplicate_locally(
    entries: Iterator[tuple[bytes, Terminal]], limit: int
) -> Iterator[tuple]:
    """Map each entry to its local representative, starting a new trie whenever one is full."""
    for first_entry in entries:
        trie = PatriciaTrie()
        for content, entry in itertools.chain([first_entry], entries):
            trie.insert(content, entry)
            if trie.held_bytes > limit:
                break
        for content, terminal in trie.terminals():
            for member in terminal.members:
                payload = content if member == terminal.owner else None
                yield member, terminal.owner, terminal.copies, payload, None


def _resolve_owners(
    entries: Iterator[tuple[bytes, Terminal]], limit: int
) -> Iterator[tuple]:
    """Map each representative in a partition to its owner, or defer it if its subtree spills."""
    trie = PatriciaTrie()
    for content, entry in entries:
        if not trie.insert(content, entry):
            yield from _emit_unresolved_entries(content, entry)
        elif trie.held_bytes > limit:
            for spilled in trie.spill(down_to=limit * 3 // 4):
                yield from _emit_unresolved_entries(*spilled)
    for content, terminal in trie.terminals():
        digest = hashlib.sha256(content).hexdigest()
        for member in terminal.members:
            yield member, terminal.owner, terminal.copies, None, digest


def _emit_unresolved_entries(content: bytes, terminal: Terminal) -> Iterator[tuple]:
    for member in terminal.members:
        yield member, None, (
            terminal.copies if member == terminal.owner else 0
        ), content, None


def _iter_entries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[bytes, Terminal]]:
    for batch in rebatch_by_bytes(batches, "content", 1 << 20):
        for member, copies, content in zip(*batch.to_pydict().values()):
            yield content, Terminal(member, copies, [member])


def _to_record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(rows, 1000)):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk)], schema=_ENTRY_SCHEMA
        )
