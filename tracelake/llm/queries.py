"""Queries that run the corpus operators with production settings on a data directory's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm import bpe
from tracelake.llm.corpus import read_corpus_table, select_text_columns
from tracelake.llm.embedding_dedup import find_near_duplicate_vectors
from tracelake.llm.exact_dedup import find_exact_duplicates
from tracelake.llm.jaccard_join import find_similar_documents
from tracelake.llm.line_dedup import remove_repeated_lines
from tracelake.llm.mixing import mix_sources
from tracelake.llm.pseudonyms import PII_FORMATS, pseudonymize
from tracelake.llm.substring_dedup import remove_repeated_substrings
from tracelake.llm.toxicity import score_toxicity, train_toxicity
from tracelake.llm.toxicity_model import ToxicityModel
from tracelake.scratch import new_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
PSEUDONYM_KEY_SETTING = "spark.tracelake.pseudonyms.secret"
LEDGER_SETTING = "spark.tracelake.blobLedger"

# Default key for trying the query on sample data. Anyone can reverse pseudonyms made with it.
_DEMO_PSEUDONYM_KEY = "trial key"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _count_occurrences(values: Column, target: str) -> Column:
    return (
        F.size(F.filter(values, lambda value: value == target))
        .cast("long")
        .alias(f"n_{target}")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of three or more lines, or over 50 words, from each document."""
    cleaned_df = remove_repeated_lines(_read_documents(spark, data_dir))
    return cleaned_df.withColumn("n_runs", F.size("runs").cast("long")).drop("runs")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels table, holding out a third of it for testing."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(_read_documents(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored_df = score_toxicity(
        select_text_columns(_read_documents(spark, data_dir)),
        toxicity_model(spark, data_dir),
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document and count the replacements of each kind.

    The key is read from the session config ``spark.tracelake.pseudonyms.secret``.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _DEMO_PSEUDONYM_KEY)
    return pseudonymize(_read_documents(spark, data_dir), key).select(
        "doc_id",
        "text",
        F.size("kinds").cast("long").alias("n_replaced"),
        *(_count_occurrences(F.col("kinds"), fmt.kind) for fmt in PII_FORMATS),
    )


def round_trip(docs: DataFrame) -> DataFrame:
    """Return each row's token count, digests of its ids and decoded text, and ``packed`` ids."""
    path = bpe.tokenizer_path(TOKENIZER_FILE)
    return bpe.encode(docs, path, and_decode=True).select(
        "doc_id",
        (F.length("packed") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "packed",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return round_trip(_read_documents(spark, data_dir)).drop("packed")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings, and hash the remaining text."""
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, weighted 3:1:2."""
    mixed_df = mix_sources(_read_documents(spark, data_dir))
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings within each label at a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return find_similar_documents(_read_documents(spark, data_dir))
