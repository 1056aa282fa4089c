"""Line-level deduplication: use winnowing to remove runs of lines seen earlier in the corpus.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every ``gram_lines`` consecutive lines and
selects the minimum hash in each window. Two identical runs of ``min_lines`` lines contain a full
window, so they are guaranteed to select the same fingerprint. Positions that share a fingerprint
are extended in both directions to every surrounding run of ``min_lines`` lines, and each run is
compared with its earliest occurrence. This takes one aggregation and one join regardless of how
often a run occurs, and never enumerates pairs.

A line can be a whole paragraph, so a shorter run also qualifies if it has at least ``min_words``
words. Such a run does not contain a full window, so it gets its own fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.columns import evaluate_once, bind_once
from tracelake.llm.corpus import WORD_PATTERN, deduplicate_by_id, select_text_columns
from tracelake.llm.steps import materialize_step
from tracelake.scratch import release

_PADDING_CHARS = " \t\x0b\x0c\r"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, gram_lines: int = 2, min_words: int = 51
) -> DataFrame:
    """Remove repeated runs of lines and return ``(doc_id, text, n_lines, n_removed, runs)``.

    A line is removed if it belongs to a run of at least ``min_lines`` lines or ``min_words`` words
    that also starts at an earlier position, ordered by ``doc_id`` and then line number. The earlier
    run may be in the same document and may overlap the later one.
    Lines are compared with surrounding whitespace trimmed. Blank lines are ignored when matching
    and are removed only if they fall inside a removed run. ``runs`` holds the zero-based ``first``
    and ``last`` line numbers of each maximal removed range.

    Null text stays null and has no lines; empty text is one blank line. Texts are never truncated.
    Null and duplicate ids are handled as in :func:`deduplicate_by_id`, other columns are ignored,
    and empty input returns no rows.
    """
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must be between 1 and min_lines")
    docs = deduplicate_by_id(select_text_columns(docs))
    positions = materialize_step(
        _winnow_fingerprints(docs, min_lines, gram_lines, min_words)
    )
    # Materialize both aggregates so that Spark can split the skewed join on a hot fingerprint.
    shared_fingerprints = materialize_step(
        positions.groupBy("fingerprint").count().filter(F.col("count") > 1)
    )
    runs = materialize_step(
        _extend_to_runs(
            positions.join(shared_fingerprints, "fingerprint", "left_semi"), min_lines
        )
    )
    run_start = F.struct("doc_id", "first")
    first_occurrences = materialize_step(
        runs.groupBy("hashes")
        .agg(F.min(run_start).alias("earliest"), F.max(run_start).alias("latest"))
        .filter(F.col("earliest") < F.col("latest"))
    )
    covered_lines = F.flatten(F.collect_list(F.sequence("first", "last")))
    lines_to_remove = materialize_step(
        runs.join(first_occurrences, "hashes")
        .filter(run_start > F.col("earliest"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.array_distinct(covered_lines)).alias("doomed"))
    )
    release(positions, shared_fingerprints, runs, first_occurrences)
    return _delete_repeated_lines(docs.join(lines_to_remove, "doc_id", "left"))


def _winnow_fingerprints(
    docs: DataFrame, min_lines: int, gram_lines: int, min_words: int
) -> DataFrame:
    """Return each selected fingerprint with the surrounding lines needed to extend a match."""
    window_size = min_lines - gram_lines + 1
    lines, grams = F.col("lines"), F.col("grams")

    def hash_line(line: Column, line_number: Column) -> Column:
        trimmed = F.btrim(line, F.lit(_PADDING_CHARS))
        return F.when(
            trimmed != "",
            F.struct(
                F.xxhash64(trimmed).alias("hash"),
                line_number.alias("number"),
                F.regexp_count(line, F.lit(WORD_PATTERN)).alias("words"),
            ),
        )

    def start_indices(length: int) -> Column:
        last_start = F.size(lines) - length
        return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
            F.array()
        )

    def window_argmin(start: Column) -> Column:
        window_hashes = _slice_with_null_padding(grams, start, window_size)
        return (
            start
            - 1
            + F.array_position(window_hashes, F.array_min(window_hashes)).cast("int")
        )

    def build_position(index: Column) -> Column:
        context = F.array_compact(
            _slice_with_null_padding(
                lines, index - window_size + 1, window_size - 1 + min_lines
            )
        )
        return F.struct(grams[index].alias("fingerprint"), context.alias("around"))

    def fingerprint_short_runs(length: int) -> Column:
        def fingerprint_if_enough_words(start: Column) -> Column:
            run = _slice_with_null_padding(lines, start, length)
            word_count = sum(lines[start + offset]["words"] for offset in range(length))
            # Include the length so the fingerprint differs from the gram hash of the same lines.
            fingerprint = F.xxhash64(run["hash"], F.lit(length)).alias("fingerprint")
            return F.when(
                word_count >= min_words, F.struct(fingerprint, run.alias("around"))
            )

        return F.array_compact(
            F.transform(start_indices(length), fingerprint_if_enough_words)
        )

    hashed_lines = F.array_compact(F.transform(F.split("text", "\n"), hash_line))
    gram_hashes = F.transform(
        start_indices(gram_lines),
        lambda start: F.xxhash64(
            _slice_with_null_padding(lines, start, gram_lines)["hash"]
        ),
    )
    selected_indices = F.array_distinct(
        F.transform(start_indices(min_lines), window_argmin)
    )
    positions = F.concat(
        F.transform(selected_indices, build_position),
        *map(fingerprint_short_runs, range(1, min_lines)),
    )
    return (
        docs.select("doc_id", evaluate_once(hashed_lines).alias("lines"))
        .withColumn("grams", evaluate_once(gram_hashes))
        .select("doc_id", F.inline(positions))
    )


def _slice_with_null_padding(values: Column, start: Column, length: int) -> Column:
    """Return ``length`` elements of ``values`` from index ``start``, with null when out of bounds.

    Inside a lambda, ``slice`` copies the whole array, which makes iterating over it quadratic.
    """
    return F.array(*(F.get(values, start + offset) for offset in range(length)))


def _extend_to_runs(positions: DataFrame, min_lines: int) -> DataFrame:
    """Extend each position left and right into every possible run of ``min_lines`` lines.

    A position with fewer lines was selected by word count and is used as a run unchanged.
    """
    length = F.least(F.size("around"), F.lit(min_lines))
    start = F.explode(F.sequence(F.lit(1), F.size("around") - length + 1))
    run = F.slice("around", F.col("start"), length)
    return positions.withColumn("start", start).select(
        "doc_id",
        run["hash"].alias("hashes"),
        run[0]["number"].alias("first"),
        run[length - 1]["number"].alias("last"),
    )


def _delete_repeated_lines(docs: DataFrame) -> DataFrame:
    removed_lines = F.coalesce("doomed", F.array().cast("array<int>"))

    def run_boundaries(offset: int) -> Column:
        return F.array_except(
            removed_lines,
            F.transform(removed_lines, lambda line_number: line_number - offset),
        )

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    lines = F.split("text", "\n")
    return docs.select(
        "doc_id",
        F.when(F.size(removed_lines) > 0, bind_once(lines, join_remaining_lines))
        .otherwise(F.col("text"))
        .alias("text"),
        F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.size(removed_lines).cast("long").alias("n_removed"),
        F.zip_with(
            run_boundaries(-1),
            run_boundaries(1),
            lambda first, last: F.struct(first.alias("first"), last.alias("last")),
        ).alias("runs"),
    )
