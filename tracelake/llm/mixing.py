"""Mix corpus sources to target weights with word-level precision.

Each source's target is met with full passes over the source plus a subset of its documents for the
remainder. Choosing that subset is a subset-sum problem, solved on counts instead of individual
documents: Spark counts the documents of each length, a bounded knapsack per source decides how many
of each length to take, and seeded random sampling decides which ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions.columns import sum_where
from tracelake.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_id,
    text_or_empty,
    select_text_columns,
)
from tracelake.llm.steps import materialize_step, materialize_step_with_metrics
from tracelake.operators.ordering import with_global_row_number

KNAPSACK_WORDS = 1 << 18

# Documents with the same source and length are bucketed into slices by this many leading bits of
# their sampling hash, so that the slices can be ranked in parallel.
_SLICE_BITS = 12


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    budget: float = 1.5,
    max_passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return ``(doc_id, source, size, source_size, target, copies, taken)`` for each document.

    A document's size is its word count. Sources are sorted by code point with nulls last, assigned
    ``weights`` round-robin, and share a total of ``budget`` times the corpus size. Each target is
    capped at ``max_passes`` times its source's size, and the excess is redistributed to the other
    sources by weight. A document appears ``copies`` times in the mix and contributes ``taken``
    words. The result is deterministic for a given seed, regardless of input partitioning.

    Null is treated as its own source. Null or empty text has size 0 and is included once per full
    pass. Documents of equal size are chosen by the sampling hash alone. Null and duplicate ids are
    handled as in :func:`deduplicate_by_id`, other columns are ignored, and empty input returns no
    rows.
    """
    if not weights or min(weights) <= 0 or budget < 0 or max_passes < 1:
        raise ValueError(
            "weights and max_passes must be positive, and the budget not negative"
        )
    doc_sizes = materialize_step(
        deduplicate_by_id(
            select_text_columns(docs, F.col("source").cast("string"))
        ).select(
            "doc_id",
            # Wrap the source in a struct to make it a null-safe join key.
            F.struct("source").alias("origin"),
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        )
    ).withColumn("slice", F.shiftright("draw", 64 - _SLICE_BITS))

    slice_counts = materialize_step(
        doc_sizes.groupBy("origin", "size", "slice").count()
    )
    length_counts = slice_counts.groupBy("origin", "size").agg(
        F.sum("count").alias("count")
    )
    total_words = F.sum(F.col("size") * F.col("count"))
    sources = length_counts.groupBy("origin").agg(total_words.alias("source_size"))
    targets = _compute_source_targets(sources, weights, budget, max_passes)

    # A source of n words has fewer than sqrt(2n) + 1 distinct lengths, which bounds the group size.
    allocation_input = length_counts.join(targets, "origin").withColumns(
        {name: F.lit(0).cast("long") for name in ("passes", "extra")}
    )
    quotas = materialize_step(
        allocation_input.groupBy("origin").applyInArrow(
            lambda group: _allocate_source_budget(group, seed), allocation_input.schema
        )
    )

    cumulative_window = Window.partitionBy("origin", "size").orderBy("slice")
    preceding_count = F.sum("count").over(cumulative_window) - F.col("count")
    slice_quotas = slice_counts.join(
        quotas.drop("count"), ["origin", "size"]
    ).withColumn("open", F.col("extra") - preceding_count)
    slice_window = Window.partitionBy("origin", "size", "slice").orderBy(
        "draw", "doc_id"
    )
    copies = F.col("passes") + (
        F.row_number().over(slice_window) <= F.col("open")
    ).cast("long")
    return (
        doc_sizes.join(slice_quotas, ["origin", "size", "slice"])
        .select(
            "doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            copies.alias("copies"),
        )
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def _compute_source_targets(
    sources: DataFrame, weights: Sequence[float], budget: float, max_passes: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Increase the words per unit of weight until uncapped sources absorb the excess from capped ones.
    """
    numbered = with_global_row_number(
        sources, [F.asc_nulls_last("origin.source")], "place"
    )
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("place") - 1) % len(weights)
    ]
    weighted, metrics = materialize_step_with_metrics(
        numbered.withColumn("weight", weight), size=F.sum("source_size")
    )
    budget_words = budget * (metrics["size"] or 0)
    cap = F.col("source_size") * float(max_passes)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * F.col("weight")
        capped_words, uncapped_weight = weighted.agg(
            sum_where(is_capped, cap), sum_where(~is_capped, F.col("weight"))
        ).first()
        if (
            not uncapped_weight
            or (budget_words - capped_words) / uncapped_weight <= words_per_weight
        ):
            break
        words_per_weight = (budget_words - capped_words) / uncapped_weight
    target = F.least(cap, words_per_weight * F.col("weight"))
    return weighted.select("origin", "source_size", target.alias("target"))


def _allocate_source_budget(length_counts: pa.Table, seed: int) -> pa.Table:
    """Compute a source's full ``passes`` and the number of ``extra`` documents of each length."""
    length_counts = length_counts.sort_by([("size", "descending")])
    source_size = length_counts["source_size"][0].as_py()
    target = length_counts["target"][0].as_py()
    passes, remainder = divmod(round(target), source_size) if source_size else (0, 0)
    extra = allocate_document_counts(
        length_counts["size"].to_numpy(),
        length_counts["count"].to_numpy(),
        remainder,
        seed,
    )
    return (
        length_counts.drop_columns(["passes", "extra"])
        .append_column("passes", pa.array(np.full(len(extra), passes)))
        .append_column("extra", pa.array(extra))
    )


def allocate_document_counts(
    sizes: np.ndarray, counts: np.ndarray, target_words: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each size to take to get closest to ``target_words``.

    ``sizes`` must be in descending order, and ``counts`` gives the documents available per size.

    Each size first gets its proportional share, so the mix is not biased toward long or short
    documents. A knapsack then fills the remaining budget. If it cannot do so exactly, more of the
    budget is reserved for it, up to the whole budget or :data:`KNAPSACK_WORDS`.
    """
    reserved_words = 0
    while True:
        shares = _allocate_proportionally(
            sizes, counts, max(0, target_words - reserved_words), seed
        )
        allocation = shares + _solve_bounded_knapsack(
            sizes, counts - shares, target_words - int(shares @ sizes)
        )
        if allocation @ sizes == target_words or reserved_words >= min(
            target_words, KNAPSACK_WORDS
        ):
            return allocation
        reserved_words = max(64, 8 * reserved_words)


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget_words: int, seed: int
) -> np.ndarray:
    """Allocate proportional shares within ``budget_words`` using stochastic rounding.

    Rounding errors carry over to the shorter lengths.
    """
    shares = np.zeros_like(counts)
    remaining_words = int(counts @ sizes)
    rounding_noise = np.random.default_rng(seed).random(len(sizes))
    for i, (size, count) in enumerate(zip(sizes.tolist(), counts.tolist())):
        if size:
            shares[i] = share = min(
                count,
                int(count * budget_words / remaining_words + rounding_noise[i]),
                budget_words // size,
            )
            budget_words = budget_words - share * size
            remaining_words = remaining_words - count * size
    return shares


def _solve_bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, target_words: int
) -> np.ndarray:
    """Return the bounded counts whose total size is closest to ``target_words``; ties go lower."""
    # Binary decomposition: bundles of 1, 2, 4, ... documents can form any count up to the bound.
    bundles = []
    for i in np.flatnonzero((sizes > 0) & (sizes < 2 * target_words)):
        remaining = int(min(counts[i], 2 * target_words // sizes[i]))
        num_docs = 1
        while remaining:
            bundles.append((i, min(num_docs, remaining)))
            remaining = remaining - min(num_docs, remaining)
            num_docs = 2 * num_docs

    reachable = np.arange(2 * target_words + 1) == 0
    backpointers = np.zeros(len(reachable), np.int32)
    for bundle_index, (i, num_docs) in enumerate(bundles):
        bundle_words = num_docs * sizes[i]
        new_totals = bundle_words + np.flatnonzero(
            reachable[:-bundle_words] & ~reachable[bundle_words:]
        )
        reachable[new_totals], backpointers[new_totals] = True, bundle_index
        if reachable[target_words]:
            break

    totals = np.flatnonzero(reachable)
    allocation = np.zeros_like(counts)
    total = totals[np.abs(totals - target_words).argmin()]
    while total:
        i, num_docs = bundles[backpointers[total]]
        allocation[i] += num_docs
        total -= num_docs * sizes[i]
    return allocation
