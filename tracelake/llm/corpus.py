"""Input conventions and helpers shared by all corpus operators.

An operator selects only the columns it needs, so extra input columns cannot collide with its own.

Row-wise operators return one output row per input row, regardless of id. Operators that compare
documents reference them by id, so they apply :func:`deduplicate_by_id` first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.sources.datasets import table_location

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(table_location(data_dir, name))


def select_text_columns(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types operators expect, plus ``extra_cols``."""
    return docs_df.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per non-null id.

    Rows with a null id are dropped because no result could reference them. Among rows that share an
    id, the minimum by the remaining columns is kept. The duplicate check reads only the ids, so
    texts are not shuffled when the ids are already unique.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        return non_null_df
    return (
        non_null_df.groupBy(key)
        .agg(F.min(F.struct(*df.columns)).alias("least"))
        .select("least.*")
    )
