"""Connected components and PageRank on edge tables.

Intermediate results are checkpointed to the shared scratch directory, which truncates lineage and
makes recovery from executor loss cheap. Checkpoints are released once they are no longer needed.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.scratch import release, store, store_measured

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_BLOCK = 1_000_000

_PASSES_PER_JOB = 8


def connected_components(
    edges: DataFrame,
    rows_per_block: int = ROWS_PER_BLOCK,
    edge_count: int | None = None,
) -> DataFrame:
    """Return ``(node, component)`` for undirected edges in string columns ``left`` and ``right``.

    Each component is identified by an arbitrary member node. Each iteration contracts every local
    component of a block to one leader, then links the leaders assigned to the same node in different
    blocks. Leaders are chosen at random, so even a path graph shrinks by a constant factor. Any
    partitioning into blocks is correct, so Spark can split a high-degree node's edges across tasks.

    Underfilled blocks contract the graph least. If ``edge_count`` is given, each iteration uses only
    as many tasks as it can fill with a block, regardless of the session's shuffle partition count.
    """
    assignment_dfs, leader_dfs = [], []
    for seed in itertools.count():
        tasks = None if edge_count is None else 1 + 2 * edge_count // rows_per_block
        block_leaders = store(
            _compute_block_leaders(edges, seed, rows_per_block, tasks)
        )
        min_leaders = block_leaders.groupBy("node").agg(
            F.min("leader").alias("component"), F.count("*").alias("n")
        )
        assignments, metrics = store_measured(
            _coalesce_if_set(min_leaders, tasks), undecided=F.sum(F.col("n") - 1)
        )
        assignment_dfs.append(assignments)
        leader_dfs.append(block_leaders)
        if not metrics["undecided"]:
            break
        edges = (
            block_leaders.join(assignments.filter(F.col("n") > 1), "node")
            .filter(F.col("leader") != F.col("component"))
            .select(F.col("leader").alias("left"), F.col("component").alias("right"))
            .distinct()
        )
        edge_count = edge_count and metrics["undecided"]

    release(*leader_dfs)
    components = assignment_dfs.pop()
    for assignments in reversed(assignment_dfs):
        prev_components = components
        final_labels = prev_components.select("node", "component").toDF(
            "component", "final"
        )
        components = store(
            assignments.join(final_labels, "component", "left").select(
                "node", F.coalesce("final", "component").alias("component")
            )
        )
        release(assignments, prev_components)
    return components.select("node", "component")


def _coalesce_if_set(rows: DataFrame, tasks: int | None) -> DataFrame:
    return rows.coalesce(tasks) if tasks else rows


def _compute_block_leaders(
    edges: DataFrame, seed: int, rows_per_block: int, tasks: int | None
) -> DataFrame:
    """Return the distinct ``(node, leader)`` pairs across all blocks."""

    def assign_leaders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, rows_per_block):
            endpoints = pa.concat_arrays(block["node"].chunks + block["other"].chunks)
            priorities = np.concatenate(
                [block["node_draw"].to_numpy(), block["other_draw"].to_numpy()]
            )
            nodes = pc.unique(endpoints.take(np.argsort(priorities)))
            left, right = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
            leaders = nodes.take(min_reachable_nodes(left, right, len(nodes)))
            yield pa.record_batch({"node": nodes, "leader": leaders})

    symmetric_edges = edges.select(
        F.inline(
            F.array(
                *(
                    F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
                    for src, dst in (("left", "right"), ("right", "left"))
                )
            )
        )
    )
    block_leaders = (
        _coalesce_if_set(symmetric_edges.hint("rebalance", "node"), tasks)
        .sortWithinPartitions("node")
        .withColumns(
            {
                f"{endpoint}_draw": F.xxhash64(endpoint, F.lit(seed))
                for endpoint in ("node", "other")
            }
        )
        .mapInArrow(assign_leaders, "node string, leader string")
    )
    return _coalesce_if_set(block_leaders.distinct(), tasks)


def _iter_blocks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while buffer.num_rows >= size:
            yield buffer.slice(0, size)
            buffer = buffer.slice(size)
    if buffer:
        yield buffer


def min_reachable_nodes(
    left: np.ndarray, right: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the smallest node index reachable from each node of an in-memory graph."""
    parents = np.arange(node_count)
    while not np.array_equal(
        left_roots := parents[left], right_roots := parents[right]
    ):
        np.minimum.at(
            parents,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
    return parents


def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Return weighted PageRank ``(node, score)`` for distinct ``(source, target, weight)`` links.

    A row with a null ``source`` only declares its target as a node. Dangling nodes distribute their
    score uniformly across all nodes, which is equivalent to solving ``x = 1 + damping * A x`` and
    normalizing ``x`` to sum to 1. Each iteration, a join and an aggregation, computes the next term
    of the series ``1 + dA 1 + (dA)^2 1 + ...``, whose tail is approximated as geometric. Iteration
    stops once the residual bounds the L1 error of the scores by ``tolerance``.
    """
    links = store(links)
    nodes = store(
        links.select(
            F.inline(
                F.array(
                    F.struct(
                        F.col("source").alias("node"),
                        F.col("weight").cast("double").alias("sent"),
                    ),
                    F.struct(F.col("target").alias("node"), F.lit(0.0).alias("sent")),
                )
            )
        )
        .filter(F.col("node").isNotNull())
        .groupBy("node")
        .agg(F.sum("sent").alias("sent"))
    )
    # A self-loop on each node carries its earlier terms forward. Each iteration therefore reads the
    # previous state only once, and all iterations in a job reuse one shuffle of the edges.
    edges = store(
        links.join(nodes.hint("merge"), F.col("source") == F.col("node"))
        .select("node", "target", damping * F.col("weight") / F.col("sent"), F.lit(0.0))
        .union(nodes.select("node", "node", F.lit(0.0), F.lit(1.0)))
        .toDF("node", "target", "share", "carry")
    )
    # Force a sort-merge join, or Spark would collect and broadcast the scores on every iteration.
    shuffled_edges = edges.hint("merge")
    partial_sum = F.col("settled")
    term = F.col("term")
    next_term = F.col("next_term")
    prev_checkpoint, ratio = nodes, 0.0
    state = nodes.select("node", F.lit(0.0), F.lit(0.0), F.lit(1.0))
    while True:
        for _ in range(_PASSES_PER_JOB):
            state = state.toDF("node", "settled", "term", "next_term").join(
                shuffled_edges, "node"
            )
            state = state.groupBy(F.col("target").alias("node")).agg(
                F.sum((partial_sum + term) * F.col("carry")).alias("settled"),
                F.sum(next_term * F.col("carry")).alias("term"),
                F.sum(next_term * F.col("share")).alias("next_term"),
            )
        mass = partial_sum + term / (1 - ratio)
        state = store(state)
        metrics = state.agg(
            F.sum(mass).alias("mass"),
            (F.sum(F.abs(next_term - ratio * term)) / (1 - ratio)).alias("residual"),
            F.try_divide(F.sum(next_term), F.sum(term)).alias("ratio"),
        ).first()
        release(prev_checkpoint)
        if (
            not metrics["mass"]
            or 2 * metrics["residual"] <= tolerance * (1 - damping) * metrics["mass"]
        ):
            release(links, edges)
            return state.select("node", (mass / F.lit(metrics["mass"])).alias("score"))
        prev_checkpoint, ratio = state, metrics["ratio"]
