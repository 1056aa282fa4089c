"""Helpers for materializing intermediate steps of long jobs and sizing their partitions.

Each step is written as a table in the shared scratch folder, so losing an executor only requires
recomputing part of one step.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation

from tracelake.scratch import store

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A row can be several megabytes, so the Parquet writer must check its buffer size every few rows.
_WIDE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}

# Values already compressed by their task do not benefit from a codec or dictionary encoding.
_PACKED_ROW_WRITE_OPTIONS = _WIDE_ROW_WRITE_OPTIONS | {
    "compression": "uncompressed",
    "parquet.enable.dictionary": "false",
}


def materialize_step(df: DataFrame, packed: bool = False) -> DataFrame:
    """Materialize ``df`` and have Spark clean up its upstream shuffle files immediately.

    Otherwise the files, roughly the size of the corpus for each shuffle, accumulate on executor
    disks until garbage collection triggers their cleanup.
    """
    conf = df.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return store(
            df, options=_PACKED_ROW_WRITE_OPTIONS if packed else _WIDE_ROW_WRITE_OPTIONS
        )
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


def materialize_step_with_metrics(
    df: DataFrame, /, packed: bool = False, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize_step` and also return the observed aggregate ``metrics``."""
    observation = Observation()
    metric_columns = [column.alias(name) for name, column in metrics.items()]
    return (
        materialize_step(df.observe(observation, *metric_columns), packed),
        observation.get,
    )


def choose_shuffle_partitions(
    df: DataFrame, total_size: int | None = 0, per_task: int = 1
) -> int:
    """Return the session's shuffle partition count, raised if tasks would exceed ``per_task``."""
    default_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(default_partitions, math.ceil((total_size or 0) / per_task))


def coalesce_to_size(df: DataFrame, total_size: int | None, per_task: int) -> DataFrame:
    """Coalesce to ``total_size / per_task`` partitions, or the default parallelism if larger.

    Each task and output file has a fixed overhead regardless of row count. In a session with many
    shuffle partitions, that overhead dominates the runtime of a small step.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(parallelism, math.ceil((total_size or 0) / per_task)))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables, each ending once ``column`` reaches ``target_bytes``."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        # Add a per-row overhead so that a table of empty values is also bounded.
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 8
        )
        first_row = consumed_bytes = 0
        while (
            last_row := int(
                np.searchsorted(end_offsets, consumed_bytes + remaining_bytes)
            )
        ) < len(end_offsets):
            yield pa.Table.from_batches(
                [*buffered, batch.slice(first_row, last_row + 1 - first_row)]
            )
            buffered = []
            remaining_bytes = target_bytes
            first_row = last_row + 1
            consumed_bytes = end_offsets[last_row]
        if first_row < len(end_offsets):
            buffered.append(batch.slice(first_row))
            remaining_bytes -= end_offsets[-1] - consumed_bytes
    if buffered:
        yield pa.Table.from_batches(buffered)
    # The Python worker is reused by later tasks, which may need this memory outside Arrow.
    pa.default_memory_pool().release_unused()
