"""Corpus builders and helpers for the operator tests. All texts are synthetic."""

from __future__ import annotations

import random
from importlib.resources import files

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    "id content count size score predicted key place word ids copies lines found kinds values "
    "blob holder origin node shard member owner component_id n_removed repeat least"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("in the way") for name in CONFLICTING_COLUMN_NAMES}
    )


def make_documents_df(spark: SparkSession, rows, sources=None) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text)`` pairs, with conflicting columns."""
    rows = list(rows)
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            "lang": pa.nulls(len(rows), pa.string()),
            "source": pa.array(sources or [None] * len(rows), pa.string()),
            "n_chars": pa.array(
                [text and len(text) or None for _, text in rows], pa.int64()
            ),
        }
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def with_null_and_duplicate_ids(texts: dict[int, str | None]) -> list[tuple]:
    """Return the rows of ``texts`` plus null-id and duplicate-id rows that add no new documents."""
    doc_id, text = next((doc_id, text) for doc_id, text in texts.items() if text)
    return [
        *texts.items(),
        (None, text),
        (None, None),
        (doc_id, text),
        (doc_id, text + " more"),
    ]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo zu ñe".split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def load_document_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    return dict(zip(*table.to_pydict().values()))


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.select(df.columns[0], *columns or df.columns[1:]).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def run_reference_sql(name: str, data_dir: str) -> dict[int, tuple]:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    statement = (files("tracelake.llm") / "sql" / f"{name}.sql").read_text()
    return {row[0]: row[1:] for row in connection.sql(statement).fetchall()}


def compute_expected_components(ids, edges) -> dict[int, tuple[int, int]]:
    """Map each id to the smallest id in its connected component and its own degree."""
    neighbours = {node: set() for node in ids}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components = {}
    for component_id in sorted(neighbours):
        stack = [component_id]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = (component_id, len(neighbours[node]))
                stack += neighbours[node]
    return components
