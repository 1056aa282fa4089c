"""Distribute rows across partitions, files and write batches, independently of their values."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tracelake.scratch import store


class BatchSplit(NamedTuple):
    """Rows with a 1-based ``batch_no`` column, and the row count of each batch in order."""

    rows: DataFrame
    sizes: list[int]


def repartition_for_write(df: DataFrame, num_files: int | None = None) -> DataFrame:
    """Repartition round-robin into ``num_files`` partitions, or let Spark rebalance if unset."""
    return df.repartition(num_files) if num_files else df.hint("rebalance")


def split_into_batches(df: DataFrame, batches: int = 10, seed: int = 0) -> BatchSplit:
    """Randomly assign each row to one of ``batches`` disjoint batches of roughly equal size.

    The assignment is materialized and partitioned by ``batch_no``, so it is stable across task
    retries and reading one batch does not scan the others.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    batch_numbers = range(1, batches + 1)
    observation = Observation()
    batched_df = df.withColumn(
        "batch_no", (F.rand(seed) * batches).cast("int") + 1
    ).observe(
        observation,
        *(
            F.count_if(F.col("batch_no") == batch_no).alias(str(batch_no))
            for batch_no in batch_numbers
        ),
    )
    stored_df = store(batched_df, partition_by="batch_no")
    row_counts = observation.get
    return BatchSplit(
        stored_df, [row_counts[str(batch_no)] for batch_no in batch_numbers]
    )
