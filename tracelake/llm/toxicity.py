"""Toxicity scoring with a string-kernel support vector machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracelake.llm.corpus import deduplicate_by_id, text_or_empty, select_text_columns
from tracelake.llm.steps import materialize_step, rebatch_by_bytes
from tracelake.llm.toxicity_model import ToxicityModel, fit_model
from tracelake.scratch import release

TOXICITY_THRESHOLD = 0.7

_PORTION_BYTES = 4 << 20
_MOST_CACHED_WORDS = 500_000


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    sample_chars: int = 5_000_000,
    num_landmarks: int = 512,
) -> ToxicityModel:
    """Fit a model to the sentences or documents that ``labels`` marks as ``toxic`` 1 or 0.

    Each class is sampled deterministically, up to ``sample_rows`` whole texts and ``sample_chars``
    characters. Null labels are ignored, and an id with both labels counts as toxic. Null and
    duplicate ids in ``docs`` are handled as in :func:`deduplicate_by_id`. Without examples of both
    classes, the model classifies nothing as toxic.
    """
    docs = deduplicate_by_id(select_text_columns(docs))
    labeled_df = (
        labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(F.col("toxic").cast("int") > 0).alias("is_toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    toxic_df, non_toxic_df = (
        labeled_df.filter(F.col("is_toxic") == label)
        .orderBy(*sample_order)
        .limit(sample_rows)
        for label in (True, False)
    )
    sampled_df = materialize_step(
        docs.join(F.broadcast(toxic_df.union(non_toxic_df)), "doc_id").withColumns(
            {"text": text_or_empty(), "chars": F.length(text_or_empty())}
        )
    )
    class_window = Window.partitionBy("is_toxic").orderBy(*sample_order)
    within_budget_df = (
        sampled_df.filter(F.col("chars") <= sample_chars)
        .select("doc_id", F.sum("chars").over(class_window).alias("used"))
        .filter(F.col("used") <= sample_chars)
    )
    train_table = (
        sampled_df.join(F.broadcast(within_budget_df), "doc_id")
        .toArrow()
        .sort_by("doc_id")
    )
    release(sampled_df)
    return fit_model(
        train_table["text"].combine_chunks(),
        train_table["is_toxic"].to_numpy(),
        num_landmarks,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``predicted`` flag, 1 if ``score >= threshold``.

    A text's score is the maximum over its sentences, so a single insult counts regardless of text
    length. Null or empty text scores the same as non-toxic text. Each input row produces one output
    row, regardless of its id. Existing ``score`` and ``predicted`` columns are replaced, other
    columns are preserved, and empty input returns no rows.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_cache: dict[str, float] = {}
        for chunk in rebatch_by_bytes(batches, "text", _PORTION_BYTES):
            scores = model.scores(chunk["text"].combine_chunks(), word_cache)
            yield from chunk.append_column("score", pa.array(scores)).to_batches()
            if len(word_cache) > _MOST_CACHED_WORDS:
                word_cache.clear()

    docs = docs.drop("score", "predicted").withColumn(
        "text", F.col("text").cast("string")
    )
    scored_df = docs.mapInArrow(
        score_batches, StructType(list(docs.schema)).add("score", "double")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
