"""Exact Jaccard self-join on word shingles, using T-occurrence search over a sharded index.

1. Count each shingle across the corpus. A shingle that occurs once cannot contribute to an overlap,
   so documents with too many unique shingles are pruned.
2. Collapse documents with identical shingle sets into one node, and index each node in one shard of
   bounded size.
3. Route each node as a query to the shards that contain one of its rarest shingles. Prefix
   filtering guarantees that every sufficiently similar set is in one of those shards.
4. In each shard, use DivideSkip to find the smaller sets that reach the required overlap. Shards
   return a link count and a spanning edge per node, never the pairs.

A very large group of near-duplicates would still need an all-pairs comparison. To avoid this, nodes
are first queried against one *pilot* shard of each such group. Nodes connected by this pass form a
cluster (the ``crowd`` column). Links within a cluster cannot change the connected components, so
its nodes are then queried only against shards outside it.
"""

from __future__ import annotations

import itertools
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.blocks import (
    BLOCK_BYTES,
    KEY_BITS,
    KEYS_PER_RANGE,
    BlockRow,
    BlockTable,
    count_keys,
    map_blocks,
    pack_blocks,
    read_block,
    read_key_counts,
    run_start_mask,
)
from tracelake.llm.components import (
    LINK_SUMMARY_SCHEMA,
    resolve_components,
    link_classes,
)
from tracelake.llm.corpus import deduplicate_by_id, text_or_empty, select_text_columns
from tracelake.llm.divide_skip import InvertedIndex
from tracelake.llm.steps import (
    coalesce_to_size,
    materialize_step,
    materialize_step_with_metrics,
    choose_shuffle_partitions,
)
from tracelake.scratch import release

MAX_SHARD_POSTINGS = 200_000

# Fixed cost of a set on top of its postings. This also bounds the number of sets per shard.
_SET_OVERHEAD = 50

_BLOCKS_PER_TASK, _SHARDS_PER_TASK = 4, 4


class _ShingleSet(NamedTuple):
    shard: int
    is_query: bool
    size: int
    id: int
    copies: int
    shared: np.ndarray


def find_similar_documents(
    docs: DataFrame,
    percent: int = 80,
    words: int = 5,
    count_links: bool = False,
    shard_postings: int = MAX_SHARD_POSTINGS,
    block_bytes: int = 2 * BLOCK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)``, and optionally ``n_links``, per document.

    Each document is represented by its set of shingles of ``words`` words, with A-Z lowercased; a
    shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at
    least ``percent`` percent. Shingles are compared by 64-bit hash. ``component_id`` is the smallest
    id in the connected component. Setting ``count_links`` adds ``n_links``, which requires comparing
    all pairs in each group of near-duplicates, in tiles of bounded size.

    A text that is null or has no words has no shingles and no links. Texts are never truncated. Null
    and duplicate ids are handled as in :func:`deduplicate_by_id`, other columns are ignored, and
    empty input returns no rows.
    """
    if not 0 < percent <= 100 or words < 1:
        raise ValueError("percent must be from 1 to 100, and words positive")
    content = text_or_empty().cast("binary").alias("content")
    contents = deduplicate_by_id(select_text_columns(docs)).select(
        F.col("doc_id").alias("id"), content
    )
    blocks = pack_blocks(contents, block_bytes)
    shingle_sets = _build_shingle_sets(blocks, percent, words)
    distinct_sets = (
        shingle_sets.filter(F.col("shared").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("id").alias("node"),
            F.count("*").alias("copies"),
            F.first("size").alias("size"),
            F.first("shared").alias("shared"),
        )
    )
    nodes, metrics = materialize_step_with_metrics(
        coalesce_to_size(distinct_sets, blocks.count, _BLOCKS_PER_TASK),
        postings=F.sum(F.size("shared") + _SET_OVERHEAD),
    )

    def materialize_routing(df: DataFrame) -> DataFrame:
        return materialize_step(
            coalesce_to_size(df, metrics["postings"], _SHARDS_PER_TASK * shard_postings)
        )

    width = choose_shuffle_partitions(nodes, metrics["postings"], shard_postings // 2)
    routing_table = materialize_step(_build_routing_table(nodes, percent, width))
    search = partial(
        _run_sharded_search, nodes, percent, width, shard_postings, materialize_routing
    )
    if count_links:
        summaries = search(routing_table, pilots_only=False)
    else:
        pilot_summaries = search(routing_table, pilots_only=True)
        cluster_id = F.when(F.isnotnull("component"), F.xxhash64("component"))
        clustered_routing = materialize_step(
            routing_table.join(
                resolve_components(pilot_summaries), "node", "left"
            ).withColumn("crowd", cluster_id)
        )
        summaries = pilot_summaries.union(search(clustered_routing, pilots_only=False))

    members = shingle_sets.drop("shared").join(
        nodes.select("digest", "node", "copies"), "digest", "left"
    )
    components = link_classes(materialize_step(members), summaries)
    release(shingle_sets, nodes, routing_table)
    columns = [
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        "component_id",
    ]
    return (
        components.select(*columns, "n_links")
        if count_links
        else components.select(*columns)
    )


def hash_shingles(text: bytes, words: int) -> np.ndarray:
    """Return the sorted hashes of the distinct shingles in ``text``."""
    tokens = text.lower().split()
    token_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens)
    )
    num_shingles = max(1, len(tokens) - words + 1)
    shingle_hashes = token_hashes[:num_shingles]
    for offset in range(1, min(words, len(tokens))):
        shingle_hashes = (
            shingle_hashes * np.uint64(0x9E3779B97F4A7C15)
            + token_hashes[offset : offset + num_shingles]
        )
    shingle_hashes = np.sort(shingle_hashes.view(np.int64))
    return shingle_hashes[run_start_mask(shingle_hashes)]


def _build_shingle_sets(blocks: BlockTable, percent: int, words: int) -> DataFrame:
    """Return each set's size, digest and shared shingles (rarest first; null if it cannot link)."""

    def shingle_block(row: BlockRow) -> tuple[list[np.ndarray], np.ndarray]:
        content, offsets = read_block(row)
        shingle_sets = [
            hash_shingles(content[start:end], words)
            for start, end in itertools.pairwise(offsets.tolist())
        ]
        # Shingles whose truncated keys collide are counted together, which only adds some work.
        return shingle_sets, np.concatenate(shingle_sets) & (2**KEY_BITS - 1)

    def summarize_block(row: BlockRow) -> Iterator[pa.RecordBatch]:
        shingle_sets, keys = shingle_block(row)
        sizes = [len(shingles) for shingles in shingle_sets]
        shared = []
        for shingles, counts in zip(
            shingle_sets, np.split(read_key_counts(row, keys), np.cumsum(sizes))
        ):
            num_shared = np.count_nonzero(counts > 1)
            can_link = num_shared > 0 and 100 * num_shared >= percent * len(shingles)
            shared.append(
                shingles[np.argsort(counts, kind="stable")[-num_shared:]]
                if can_link
                else None
            )
        yield pa.record_batch(
            {
                "id": row["ids"],
                "size": sizes,
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "shared": pa.array(shared, pa.list_(pa.int64())),
            }
        )

    key_counts = count_keys(
        blocks,
        lambda row: shingle_block(row)[1],
        bytes_per_key=6,
        range_keys=KEYS_PER_RANGE,
    )
    shingle_sets = materialize_step(
        map_blocks(
            coalesce_to_size(
                blocks.table.join(key_counts.by_block(), "block", "left"),
                blocks.count,
                per_task=1,
            ),
            summarize_block,
            "id long, size long, digest binary, shared array<long>",
        )
    )
    release(blocks.table, key_counts.table)
    return shingle_sets


def _build_routing_table(nodes: DataFrame, percent: int, width: int) -> DataFrame:
    """Return each node's ``home`` bucket, cost in postings, and index and query prefixes."""

    def prefix(numerator: int, denominator: int) -> Column:
        """Return enough of the rarest shingles that any overlap of this fraction includes one."""
        min_overlap = F.expr(
            f"(size * {numerator} + {denominator - 1}) div {denominator}"
        )
        length = F.greatest(F.lit(0), F.size("shared") - min_overlap + 1)
        return F.slice("shared", 1, length.cast("int"))

    return nodes.select(
        "node",
        # Similar sets tend to share their minimum hash, so each query is routed to few shards.
        F.pmod(F.xxhash64(F.array_min("shared")), width).alias("home"),
        F.lit(None).cast("long").alias("crowd"),
        (F.size("shared") + _SET_OVERHEAD).alias("postings"),
        prefix(2 * percent, 100 + percent).alias("index_prefix"),
        prefix(percent, 100).alias("query_prefix"),
    )


def _split_skewed_keys(
    df: DataFrame,
    key: str,
    max_postings: int,
    materialize_routing: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Salt skewed keys by adding each key's bucket count (``parts``) and each row's ``part``."""
    num_parts = F.ceil(F.sum("postings") / max_postings)
    part_counts = materialize_routing(df.groupBy(key).agg(num_parts.alias("parts")))
    return df.join(part_counts, key).withColumn(
        "part", F.pmod(F.xxhash64("node", key), "parts")
    )


def _run_sharded_search(
    nodes: DataFrame,
    percent: int,
    width: int,
    shard_postings: int,
    materialize_routing: Callable[[DataFrame], DataFrame],
    routing_table: DataFrame,
    pilots_only: bool,
) -> DataFrame:
    """Search the shards and return the materialized link summaries.

    With ``pilots_only``, search just one shard of each oversized ``home`` bucket.
    """
    bucketed = routing_table.withColumn("home", F.coalesce("crowd", "home"))
    shard = F.xxhash64("home", "part")
    indexed = _split_skewed_keys(
        bucketed, "home", shard_postings, materialize_routing
    ).withColumn("shard", shard)
    if pilots_only:
        indexed = indexed.filter((F.col("parts") > 1) & (F.col("part") == 0))
    # All shards of a cluster share one route, so excluding it costs no more than excluding a shard.
    route = F.coalesce("crowd", "shard").alias("route")
    indexed = materialize_routing(
        indexed.select("node", "shard", route, "index_prefix")
    )
    tokens = indexed.select("route", F.explode("index_prefix").alias("token"))
    token_routes = materialize_routing(tokens.distinct())
    queries = materialize_routing(
        routing_table.select(
            "node", "crowd", "postings", F.explode("query_prefix").alias("token")
        )
        .join(token_routes, "token")
        .filter(~F.col("route").eqNullSafe(F.col("crowd")))
        .select("node", "postings", "route")
        .distinct()
    )

    # Salt the queries of hot routes too, and replicate the route's shards to each part.
    queries = _split_skewed_keys(
        queries, "route", shard_postings // 2, materialize_routing
    )
    tiles = materialize_routing(
        queries.select("route", "part")
        .distinct()
        .join(indexed.select("route", "shard").distinct(), "route")
    )
    tile = F.xxhash64("shard", "part").alias("shard")
    index_role = F.lit(False).alias("is_query")
    assignments = (
        indexed.join(tiles, "shard")
        .select("node", tile, index_role)
        .union(queries.join(tiles, ["route", "part"]).select("node", tile, F.lit(True)))
    )
    summaries = materialize_step(
        nodes.join(assignments, "node")
        .repartition(choose_shuffle_partitions(nodes, width, 8), "shard")
        .sortWithinPartitions("shard", "is_query", "size", "node")
        .select("shard", "is_query", "size", "node", "copies", "shared")
        .mapInArrow(
            partial(_search_shards, percent, not pilots_only), LINK_SUMMARY_SCHEMA
        )
    )
    release(indexed, token_routes, tiles)
    return summaries


def _search_shards(
    percent: int, deduplicate_pairs: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_nodes() -> Iterator[_ShingleSet]:
        for batch in batches:
            scalar_columns = (column.to_pylist() for column in batch.columns[:-1])
            for *fields, shared in zip(*scalar_columns, batch["shared"]):
                yield _ShingleSet(*fields, np.sort(shared.values.to_numpy()))

    for _, shard_nodes in itertools.groupby(iter_nodes(), lambda node: node.shard):
        summaries = _search_shard(percent, deduplicate_pairs, shard_nodes)
        while rows := list(itertools.islice(summaries, 10_000)):
            yield pa.record_batch(
                dict(zip(("node", "links", "leader"), np.array(rows).T))
            )


def _search_shard(
    percent: int, deduplicate_pairs: bool, nodes: Iterator[_ShingleSet]
) -> Iterator[tuple]:
    """Build the shard's inverted index and stream its queries against it.

    ``nodes`` must yield the nodes to index first, sorted by size, followed by the queries.
    """
    role_groups = itertools.groupby(nodes, lambda node: node.is_query)
    indexed = list(next(role_groups)[1])
    index = InvertedIndex([node.shared for node in indexed])
    sort_keys = [(n.size, n.id) for n in indexed]
    sizes, copies = np.array([(node.size, node.copies) for node in indexed]).T.copy()
    link_counts = np.zeros(len(indexed), np.int64)
    leaders = np.arange(len(indexed))

    for query in next(role_groups, (True, ()))[1]:
        start = int(sizes.searchsorted(-(-query.size * percent // 100)))
        # To evaluate each pair only once, check it only when the query is the larger set.
        upper_bound = (
            (query.size, query.id)
            if deduplicate_pairs
            else (query.size * 100 // percent + 1,)
        )
        stop = bisect_left(sort_keys, upper_bound)
        if start >= stop:
            continue
        min_overlaps = -(-(query.size + sizes[start:stop]) * percent // (100 + percent))
        matches = index.search(query.shared, start, min_overlaps)
        if len(matches):
            link_counts[matches] += query.copies
            matched_leaders = leaders[matches]
            if matched_leaders.min() != matched_leaders.max():
                leaders[np.isin(leaders, matched_leaders)] = matched_leaders[0]
            yield query.id, copies[matches].sum(), indexed[matched_leaders[0]].id
    for i in np.flatnonzero(link_counts):
        yield indexed[i].id, link_counts[i], indexed[leaders[i]].id
