"""Corpus pipeline: toxicity filtering, line and near-duplicate removal, mixing, tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last return the columns of
``documents`` and drop any others. Handling of nulls, empty texts and duplicate ids follows the
stage's underlying operator, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm.corpus import deduplicate_by_id, read_corpus_table
from tracelake.llm.jaccard_join import find_similar_documents
from tracelake.llm.line_dedup import remove_repeated_lines
from tracelake.llm.mixing import mix_sources
from tracelake.llm.queries import round_trip, toxicity_model
from tracelake.llm.steps import materialize_step
from tracelake.llm.toxicity import score_toxicity
from tracelake.scratch import release

DOCUMENT_COLUMN_TYPES = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "long",
}


def _cast_to_document_schema(docs: DataFrame) -> DataFrame:
    return docs.select(
        *(F.col(name).cast(dtype) for name, dtype in DOCUMENT_COLUMN_TYPES.items())
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    scored_df = score_toxicity(
        _cast_to_document_schema(docs), toxicity_model(spark, sf_dir)
    )
    return _cast_to_document_schema(scored_df.filter(F.col("predicted") == 0))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen line sequences, dropping documents that lose all their words."""
    docs = deduplicate_by_id(_cast_to_document_schema(docs))
    has_removed_lines = F.col("n_removed") > 0
    return _cast_to_document_schema(
        remove_repeated_lines(docs)
        .filter(~has_removed_lines | F.col("text").rlike(r"\S"))
        .join(docs.drop("text"), "doc_id")
        .withColumn(
            "n_chars",
            F.when(has_removed_lines, F.length("text")).otherwise(F.col("n_chars")),
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    docs = deduplicate_by_id(_cast_to_document_schema(docs))
    duplicates_df = find_similar_documents(docs).filter(
        F.col("doc_id") != F.col("component_id")
    )
    return docs.join(duplicates_df, "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix, emitting zero, one or two copies of each."""
    docs = deduplicate_by_id(_cast_to_document_schema(docs))
    with_copies_df = docs.join(mix_sources(docs).select("doc_id", "copies"), "doc_id")
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return _cast_to_document_schema(with_copies_df.withColumn("repeat", repeats))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids for every row, duplicates included, with id and decoded-text digests."""
    return round_trip(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix_sources", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        docs, previous_df = materialize_step(stage(spark, docs, sf_dir)), docs
        if stage_index:
            release(previous_df)
    return docs
