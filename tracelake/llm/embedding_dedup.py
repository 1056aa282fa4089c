"""Near-duplicate embedding detection using a forest of random-projection spill trees.

Each label is the root of several trees. At each level, Spark splits every oversized node at the
median of a random projection, and points close to the median spill into both children. Points are
compared exactly within each leaf. A pair is counted only in the first leaf that contains both
points, so tasks return link counts and spanning edges instead of pairs.

Splitting a node that is not much wider than the maximum link distance would separate many linked
pairs, so such a node remains a leaf regardless of size. It is compared in parallel tiles of bounded
size, so none of its links are lost. Each split of a wide node still separates a few pairs, so
deeper forests use more trees.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.components import LINK_SUMMARY_SCHEMA, link_classes
from tracelake.llm.corpus import deduplicate_by_id
from tracelake.llm.steps import materialize_step, materialize_step_with_metrics
from tracelake.operators.graphs import min_reachable_nodes
from tracelake.scratch import release

# Number of candidate directions per split (the widest is used), and the maximum fraction of a
# node's points that either child may receive.
_DIRECTIONS, _LARGEST_CHILD = 3, 0.65

# As fractions of the maximum link distance: the spill margin on each side of the median, and the
# minimum gap between the median and the largest-child quantiles required to split a node.
_SPILL, _CLEARANCE = 0.5, 0.75

# Probability that the tightest allowed split separates a pair at the threshold: the density at the
# median (0.15 / _CLEARANCE) times the mean excess of a normal gap over both spill margins (0.167).
_SPLIT_MISS_PROBABILITY = 0.034

# Acceptable probability that every tree separates such a pair.
_FOREST_MISS_PROBABILITY = 0.001


def find_near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.98,
    trees: int = 8,
    leaf_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)``.

    Vectors with the same label and dimension are linked if they share a leaf and their cosine
    similarity, in double precision, is at least ``cosine``. Identical vectors are always linked.
    The smallest id in each connected component is kept. ``trees`` is a minimum: it is increased
    until, for the largest label, the estimated probability of missing a pair exactly at the
    threshold is at most 0.1%.

    A vector has no links if it or its label is null, or if it is empty, all zeros, or has a null or
    non-finite element. Null and duplicate ids are handled as in :func:`deduplicate_by_id`, other
    columns are ignored, and empty input returns no rows.
    """
    if not 0 < cosine <= 1 or trees < 1 or leaf_size < 2:
        raise ValueError(
            "cosine must be in (0, 1], trees positive and leaf_size at least 2"
        )
    vectors = deduplicate_by_id(
        vectors.select(
            F.col("vec_id").cast("long").alias("id"),
            F.col("embedding").cast("array<double>"),
            "label",
        ),
        "id",
    )
    is_valid = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda x: F.abs(x) < math.inf)
        & F.exists("embedding", lambda x: x != 0)
    )
    points = materialize_step(
        vectors.filter(is_valid)
        .groupBy("label", "embedding")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    )
    root_sizes = points.groupBy("label", F.size("embedding")).count()
    trees = max(
        trees,
        _estimate_tree_count(root_sizes.agg(F.max("count")).first()[0] or 0, leaf_size),
    )
    leaves = _build_forest(points, trees, leaf_size, math.sqrt(2 - 2 * cosine), seed)

    tile, other_tile = F.col("tile"), F.col("other")
    summaries = (
        points.join(_assign_tiles(leaves, leaf_size), "node")
        .select("*", F.inline("places"))
        .filter(F.col("partners") > 0)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .select(
            "node",
            "copies",
            "embedding",
            "label",
            "leaf",
            F.col("places.leaf").alias("leaves"),
            F.size("embedding").alias("width"),
            F.least(tile, other_tile).alias("low_tile"),
            F.greatest(tile, other_tile).alias("high_tile"),
            "tile",
        )
        .groupBy("leaf", "label", "width", "low_tile", "high_tile")
        .applyInArrow(
            lambda group: _verify_tile_pairs(group, cosine), LINK_SUMMARY_SCHEMA
        )
    )
    members = vectors.join(points, ["label", "embedding"], "left").select(
        "id", "node", "copies"
    )
    return link_classes(materialize_step(members), materialize_step(summaries)).select(
        F.col("id").alias("vec_id"),
        "n_links",
        "component_id",
        (F.col("id") == F.col("component_id")).alias("kept"),
    )


def _estimate_tree_count(num_points: int, leaf_size: int) -> int:
    """Estimate the trees needed for a root of ``num_points`` points, assuming worst-case splits."""
    if num_points <= leaf_size:
        return 1
    depth = math.ceil(math.log(leaf_size / num_points, _LARGEST_CHILD))
    return math.ceil(
        math.log(_FOREST_MISS_PROBABILITY, 1 - (1 - _SPLIT_MISS_PROBABILITY) ** depth)
    )


def _build_forest(
    points: DataFrame, num_trees: int, leaf_size: int, max_distance: float, seed: int
) -> DataFrame:
    """Build spill trees for links up to ``max_distance``; return ``(node, leaves)`` per point."""
    spill_margin = _SPILL * max_distance
    assignments = points.withColumn(
        "tree", F.explode(F.lit(list(range(num_trees))))
    ).select(
        "node", "tree", F.xxhash64("label", F.size("embedding"), "tree").alias("cell")
    )
    probabilities = [1 - _LARGEST_CHILD, 0.5, _LARGEST_CHILD]
    quantiles = F.array(
        *(
            F.percentile_approx(F.col("heights")[i], probabilities, 1000)
            for i in range(_DIRECTIONS)
        )
    )
    best_split = F.array_max(
        F.transform(
            quantiles,
            lambda q, direction: F.struct(
                F.least(q[1] - q[0], q[2] - q[1]).alias("clearance"),
                direction.alias("direction"),
                q[1].alias("median"),
            ),
        )
    )
    should_split = (F.col("size") > leaf_size) & (
        F.col("cut.clearance") > _CLEARANCE * max_distance
    )
    offset = F.col("heights")[F.col("cut.direction")] - F.col("cut.median")
    sides = F.array_compact(
        F.array(F.when(offset <= spill_margin, 0), F.when(offset > -spill_margin, 1))
    )

    leaf_cells, materialized = [], []
    for level in itertools.count():
        projections = points.select("node", "embedding").mapInArrow(
            partial(_project_embeddings, num_trees, [seed, level]),
            "node long, tree long, heights array<double>",
        )
        projected_points = materialize_step(
            assignments.join(projections, ["node", "tree"])
        )
        cells, metrics = materialize_step_with_metrics(
            projected_points.groupBy("cell").agg(
                F.count("*").alias("size"), best_split.alias("cut")
            ),
            splits=F.count_if(should_split),
        )
        materialized += [projected_points, cells]
        leaf_cells.append(cells.filter(~should_split))
        if not metrics["splits"]:
            break
        assignments = (
            projected_points.join(cells.filter(should_split), "cell")
            .withColumn("side", F.explode(sides))
            .select("node", "tree", F.xxhash64("cell", "side").alias("cell"))
        )

    leaves = materialize_step(
        reduce(DataFrame.union, materialized[::2])
        .join(reduce(DataFrame.union, leaf_cells), "cell")
        .groupBy("node")
        .agg(F.collect_list("cell").alias("leaves"))
    )
    release(*materialized)
    return leaves


def _assign_tiles(leaves: DataFrame, leaf_size: int) -> DataFrame:
    """Assign each point to one tile in each of its leaves and return ``(node, places)``.

    Within each ``leaf``, a point's ``tile`` is compared with the first ``partners`` tiles.

    All trees find roughly the same dense clusters. To avoid redundant comparisons in an oversized
    leaf, the largest group of points already compared in one earlier leaf is assigned to the last
    tiles, which are not compared with each other.
    """
    leaf = F.col("leaf")
    first_leaf = F.col("first")
    size = F.col("size")
    members = leaves.select(
        "node", F.array_min("leaves").alias("first"), F.explode("leaves").alias("leaf")
    )
    largest_compared_group = F.max(
        F.when(first_leaf < leaf, F.struct("count", "first"))
    )
    oversized_leaves = materialize_step(
        members.groupBy("leaf", "first")
        .count()
        .groupBy("leaf")
        .agg(F.sum("count").alias("size"), largest_compared_group.alias("met"))
        .filter(size > leaf_size)
    )
    is_compared = first_leaf == F.col("met.first")
    compared_count = F.coalesce("met.count", F.lit(0))
    new_tiles = F.coalesce(F.ceil((size - compared_count) / leaf_size), F.lit(1))
    compared_tiles = F.ceil(compared_count / leaf_size)
    node_hash = F.xxhash64("node")
    tile = F.when(is_compared, new_tiles + F.pmod(node_hash, compared_tiles)).otherwise(
        F.pmod(node_hash, new_tiles)
    )
    num_partners = F.when(is_compared, new_tiles).otherwise(new_tiles + compared_tiles)
    assignment = F.struct("leaf", tile.alias("tile"), num_partners.alias("partners"))
    assignments = materialize_step(
        members.join(oversized_leaves, "leaf", "left")
        .groupBy("node")
        .agg(F.collect_list(assignment).alias("places"))
    )
    release(oversized_leaves)
    return assignments


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so its squares stay in range."""
    matrix = pc.list_flatten(embeddings).to_numpy().reshape(len(embeddings), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _project_embeddings(
    num_trees: int, seed: list[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"]).to_numpy()
        for dim in np.unique(dims):
            dim_batch = batch.filter(dims == dim)
            matrix = _to_scaled_matrix(dim_batch["embedding"])
            directions = np.random.default_rng(seed).normal(
                size=(dim, num_trees * _DIRECTIONS)
            )
            projections = (
                matrix @ directions / np.linalg.norm(matrix, axis=1, keepdims=True)
            ).ravel()
            offsets = np.arange(0, len(projections) + 1, _DIRECTIONS, dtype=np.int32)
            yield pa.record_batch(
                {
                    "node": dim_batch["node"].to_numpy().repeat(num_trees),
                    "tree": np.tile(np.arange(num_trees), len(matrix)),
                    "heights": pa.ListArray.from_arrays(offsets, projections),
                }
            )


def _verify_tile_pairs(points: pa.Table, cosine: float) -> pa.Table:
    """Verify the candidate pairs within one tile, or between two tiles, of a leaf."""
    leaf, low_tile, high_tile = (
        points[name][0].as_py() for name in ("leaf", "low_tile", "high_tile")
    )
    low_rows, high_rows = (
        np.flatnonzero(points["tile"].to_numpy() == tile)
        for tile in (low_tile, high_tile)
    )
    matrix = _to_scaled_matrix(points["embedding"])
    squared_norms = np.einsum("ij,ij->i", matrix, matrix)
    norm_products = np.sqrt(np.outer(squared_norms[low_rows], squared_norms[high_rows]))
    is_link = matrix[low_rows] @ matrix[high_rows].T / norm_products >= cosine
    left, right = np.nonzero(np.triu(is_link, 1) if low_tile == high_tile else is_link)
    left, right = low_rows[left], high_rows[right]

    for leaf_mask in _earlier_leaf_bitmask(points["leaves"].combine_chunks(), leaf):
        is_new_pair = leaf_mask[left] & leaf_mask[right] == 0
        left = left[is_new_pair]
        right = right[is_new_pair]

    nodes = points["node"].to_numpy()
    copies = points["copies"].to_numpy()
    num_points = len(matrix)
    link_counts = np.bincount(left, copies[right], num_points) + np.bincount(
        right, copies[left], num_points
    )
    leaders = nodes[min_reachable_nodes(left, right, num_points)]
    summaries = pa.table(
        {"node": nodes, "links": link_counts.astype(np.int64), "leader": leaders}
    )
    return summaries.filter(link_counts > 0)


def _earlier_leaf_bitmask(leaves: pa.ListArray, leaf: int) -> np.ndarray:
    """Return a bitmask of the leaves before ``leaf`` that contain each point, 64 leaves per row."""
    point_indices = pc.list_parent_indices(leaves).to_numpy()
    leaf_ids = leaves.flatten().to_numpy()
    earlier_leaves, bit_indices = np.unique(
        leaf_ids[leaf_ids < leaf], return_inverse=True
    )
    bitmask = np.zeros((math.ceil(len(earlier_leaves) / 64), len(leaves)), np.int64)
    np.bitwise_or.at(
        bitmask,
        (bit_indices // 64, point_indices[leaf_ids < leaf]),
        1 << bit_indices % 64,
    )
    return bitmask
