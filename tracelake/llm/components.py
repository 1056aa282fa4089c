"""Merge per-task summaries of a link graph into connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.steps import coalesce_to_size, materialize_step
from tracelake.operators.graphs import ROWS_PER_BLOCK, connected_components

# For each ``node`` it linked, a task emits the number of ``links`` it counted and a ``leader`` that
# the node is connected to. This is one row per node, regardless of how many pairs the task linked.
LINK_SUMMARY_SCHEMA = "node long, links long, leader long"


def resolve_components(summaries_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in the materialized link summaries.

    A component is identified by an arbitrary one of its nodes.
    """
    edges_df = summaries_df.select(
        F.col("node").cast("string").alias("left"),
        F.col("leader").cast("string").alias("right"),
    )
    components_df = connected_components(edges_df, edge_count=summaries_df.count())
    return components_df.select(
        *(F.col(name).cast("long") for name in components_df.columns)
    )


def link_classes(members_df: DataFrame, summaries_df: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id``, the minimum id in the member's connected component.

    Each member has an ``id``. If it belongs to a group of ``copies`` exact duplicates, which are
    all linked to each other, ``node`` is the group's minimum id. Both columns are null for a member
    that cannot be linked. ``summaries_df`` is read more than once, so it should be materialized.
    """
    components_df = resolve_components(summaries_df)
    summary_count = summaries_df.count()
    min_nodes_df = components_df.groupBy("component").agg(
        F.min("node").alias("smallest")
    )
    min_nodes_df = materialize_step(
        coalesce_to_size(min_nodes_df, summary_count, ROWS_PER_BLOCK)
    )
    link_counts_df = summaries_df.groupBy("node").agg(F.sum("links").alias("links"))
    linked_df = (
        components_df.join(min_nodes_df, "component")
        .drop("component")
        .join(link_counts_df, "node")
    )
    linked_df = materialize_step(
        coalesce_to_size(linked_df, summary_count, ROWS_PER_BLOCK)
    )
    return members_df.join(linked_df, "node", "left").withColumns(
        {
            "n_links": F.coalesce("links", F.lit(0))
            + F.coalesce("copies", F.lit(1))
            - 1,
            "component_id": F.coalesce("smallest", "node", "id"),
        }
    )
