"""Exact substring deduplication using a distributed suffix array.

Suffix sorting is expensive, so two lossless steps reduce the input first. Equal windows have equal
minimizers, so a window whose minimizer occurs only once in the corpus has no duplicate and is
filtered out, leaving candidate *regions*. Identical regions, and identical *segments* of regions,
are then pre-aggregated so that a passage with a million copies is not sorted a million times. If a
segment shares its minimizer only with its own copies, sorting cannot find further matches for it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tracelake.llm.blocks import (
    BLOCK_BYTES,
    KEYS_PER_RANGE,
    BlockRow,
    count_keys,
    map_blocks,
    pack_blocks,
    read_block,
    read_key_counts,
    run_start_mask,
)
from tracelake.llm.corpus import deduplicate_by_id, text_or_empty, select_text_columns
from tracelake.llm.difference_cover import repeated_prefixes
from tracelake.llm.steps import (
    materialize_step,
    materialize_step_with_metrics,
    rebatch_by_bytes,
    choose_shuffle_partitions,
)
from tracelake.llm.windows import minimizers, find_flagged_runs, window_start_mask
from tracelake.scratch import release

_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
        "kept": pa.binary(),
    }
)


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 200,
    block_bytes: int = BLOCK_BYTES,
    range_keys: int = KEYS_PER_RANGE,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, spans, kept)`` with repeated substrings removed from each text.

    A UTF-8 byte is removed if it lies in a substring of ``length`` bytes that also occurs elsewhere
    in the input, including overlapping occurrences in the same text. No copy is retained, and
    substrings never cross text boundaries. ``spans`` lists the maximal removed ranges. ``kept`` is
    binary because a span boundary may split a multi-byte character.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Texts larger than
    a block are searched in full. Null and duplicate ids are handled as in
    :func:`deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    contents = deduplicate_by_id(select_text_columns(docs)).select(
        F.col("doc_id").alias("id"), text_or_empty().cast("binary").alias("content")
    )
    regions = _find_candidate_regions(contents, length, block_bytes, range_keys)
    distinct_regions, metrics = materialize_step_with_metrics(
        regions.groupBy("id").agg(
            F.count("*").alias("copies"),
            *(
                F.first(name).alias(name)
                for name in ("content", "cuts", "counts", "theme")
            ),
        ),
        size=F.sum(F.length("content")),
    )

    # Regions that share a passage tend to have the same smallest minimizer ("theme"), so
    # partitioning on it co-locates their segments.
    num_partitions = choose_shuffle_partitions(
        distinct_regions, metrics["size"], 4 * block_bytes
    )
    window_runs = materialize_step(
        distinct_regions.repartitionByRange(num_partitions, "theme", "id")
        .sortWithinPartitions("theme")
        .drop("theme")
        .mapInArrow(
            partial(_aggregate_pieces, length, 2 * block_bytes),
            "id binary, start long, stop long, content binary",
        )
    )
    runs_to_sort = window_runs.dropna().select(
        F.struct("id", "start").alias("id"), "content"
    )
    # Suffix sorting allocates many arrays with one entry per byte, so halve the block size.
    blocks = pack_blocks(runs_to_sort, block_bytes // 2)
    suffix_matches = repeated_prefixes(blocks, length, range_keys)
    repeated_runs = (
        window_runs.where(F.col("content").isNull())
        .drop("content")
        .union(
            suffix_matches.select(
                "id.id",
                *(F.col("id.start") + F.col(bound) for bound in ("start", "stop")),
            )
        )
    )

    offset = F.col("offset")
    span = F.array(offset + F.col("start"), offset + F.col("stop") + length - 1)
    spans_by_doc = materialize_step(
        regions.select("id", "doc_id", "offset")
        .join(repeated_runs, "id")
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.collect_list(span).alias("covered"))
    )
    release(regions, distinct_regions, window_runs, blocks.table, suffix_matches)
    return contents.join(spans_by_doc, "id", "left").mapInArrow(
        _remove_covered_spans, from_arrow_schema(_RESULT_SCHEMA)
    )


def _find_candidate_regions(
    contents: DataFrame, length: int, block_bytes: int, range_keys: int
) -> DataFrame:
    """Find the regions in which every window's minimizer also occurs at another position.

    ``cuts`` splits a region's windows into segments, one per minimizer. ``counts`` holds the number
    of corpus positions where each minimizer was selected, and ``theme`` is the smallest minimizer.
    """
    kmers_per_window = max(1, length // 6)
    max_windows = max(1, block_bytes // 8)

    def compute_minimizers(content: bytes) -> tuple[np.ndarray, np.ndarray]:
        return minimizers(np.frombuffer(content, np.uint8), length, kmers_per_window)

    def extract_regions(row: BlockRow) -> Iterator[pa.RecordBatch]:
        content, bounds = read_block(row)
        keys, window_counts = compute_minimizers(content)
        is_candidate = window_start_mask(bounds, length)
        key_counts = read_key_counts(row, keys)
        is_candidate[: window_counts.sum()] &= (key_counts > 1).repeat(window_counts)
        segment_ends = np.cumsum(window_counts)
        records = []
        for text_idx, start, stop in zip(*find_flagged_runs(is_candidate, bounds)):
            for offset in range(start, stop, max_windows):
                first, last = bounds[text_idx] + [
                    offset,
                    min(stop, offset + max_windows) - 1,
                ]
                low, high = np.searchsorted(segment_ends, [first, last], side="right")
                records.append(
                    {
                        "doc_id": row["ids"][text_idx],
                        "offset": offset,
                        "content": content[first : last + length],
                        "cuts": [
                            0,
                            *(segment_ends[low:high] - first).tolist(),
                            last + 1 - first,
                        ],
                        "counts": key_counts[low : high + 1],
                        "theme": keys[low : high + 1].min(),
                    }
                )
        if records:
            yield pa.RecordBatch.from_pylist(records)

    blocks = pack_blocks(contents, block_bytes)
    minimizer_counts = count_keys(
        blocks,
        lambda row: compute_minimizers(read_block(row)[0])[0],
        (kmers_per_window + 1) // 2,
        range_keys,
    )
    regions = map_blocks(
        blocks.table.join(minimizer_counts.by_block(), "block"),
        extract_regions,
        "doc_id long, offset long, content binary, "
        "cuts array<long>, counts array<long>, theme long",
    )
    regions = materialize_step(
        regions.withColumn("id", F.unhex(F.sha2("content", 256)))
    )
    release(blocks.table, minimizer_counts.table)
    return regions


def _aggregate_pieces(
    length: int, chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate segments and yield runs of windows for each region.

    Runs that are known duplicates have null content. Runs to suffix-sort include their content.
    """
    for chunk in rebatch_by_bytes(batches, "content", chunk_bytes):
        contents, cuts = chunk["content"].to_pylist(), chunk["cuts"].combine_chunks()
        id_by_content: dict[bytes, int] = {}
        segment_ids = np.fromiter(
            (
                id_by_content.setdefault(
                    content[start : stop + length - 1], len(id_by_content)
                )
                for content, region_cuts in zip(contents, cuts)
                for start, stop in pairwise(region_cuts.values.to_numpy().tolist())
            ),
            np.int64,
        )

        # Every cut except the last in its region starts a segment.
        offsets = cuts.flatten().to_numpy()
        region_ids = pc.list_parent_indices(cuts).to_numpy()
        start_cuts = np.flatnonzero(np.diff(region_ids) == 0)
        copy_counts = np.bincount(
            segment_ids, chunk["copies"].to_numpy()[region_ids[start_cuts]]
        )
        is_first = run_start_mask(np.maximum.accumulate(segment_ids))
        may_match = (
            copy_counts[segment_ids] < pc.list_flatten(chunk["counts"]).to_numpy()
        )
        needs_sort = is_first & _fill_short_gaps(
            is_first & may_match,
            region_ids[start_cuts],
            offsets[start_cuts],
            offsets[start_cuts + 1],
            length,
        )
        for is_selected, include_content in (
            (needs_sort, True),
            (copy_counts[segment_ids] > 1, False),
        ):
            mask = np.zeros(len(offsets), bool)
            mask[start_cuts] = is_selected
            first_cuts, last_cuts = (
                np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
            )
            run_region_ids, starts, stops = (
                region_ids[first_cuts],
                offsets[first_cuts],
                offsets[last_cuts],
            )
            yield pa.record_batch(
                {
                    "id": chunk["id"].take(run_region_ids).combine_chunks(),
                    "start": starts,
                    "stop": stops,
                    "content": pa.array(
                        [
                            (
                                contents[region_id][start : stop + length - 1]
                                if include_content
                                else None
                            )
                            for region_id, start, stop in zip(
                                run_region_ids, starts, stops
                            )
                        ],
                        pa.binary(),
                    ),
                }
            )


def _fill_short_gaps(
    is_selected: np.ndarray,
    region_ids: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    length: int,
) -> np.ndarray:
    """Fill the gaps between selected segments whose bytes overlap and would be sorted twice."""
    selected = np.flatnonzero(is_selected)
    filled_mask = is_selected.copy()
    if len(selected):
        left, right = selected[:-1], selected[1:]
        overlaps = (region_ids[left] == region_ids[right]) & (
            starts[right] < stops[left] + length - 1
        )
        filled_mask[selected[0] : selected[-1]] |= overlaps.repeat(right - left)
    return filled_mask


def _remove_covered_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_bytes(batches, "content", BLOCK_BYTES):
        rows = []
        for doc_id, content, covered_spans in zip(*chunk.to_pydict().values()):
            merged_spans, retained, cursor = [], [], 0
            for start, stop in sorted(covered_spans or ()):
                if start > cursor or not merged_spans:
                    retained.append(content[cursor:start])
                    merged_spans.append({"start": start})
                merged_spans[-1]["stop"] = cursor = max(cursor, stop)
            retained = b"".join([*retained, content[cursor:]])
            rows.append(
                {
                    "doc_id": doc_id,
                    "n_bytes": len(content),
                    "spans": merged_spans,
                    "kept": retained,
                }
            )
        yield pa.RecordBatch.from_pylist(rows, _RESULT_SCHEMA)
