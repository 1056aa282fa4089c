"""Maintain a table of the latest entity records from a stream of harvested files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.columns import evaluate_once
from tracelake.functions.json_text import parse_object
from tracelake.sources.documents import filter_invalid_documents
from tracelake.streaming.counts import StreamOutput
from tracelake.streaming.job import StreamJob


def upsert_creatures(job: StreamJob, files: DataFrame) -> StreamOutput:
    """Upsert each creature's summary fields from its latest harvest, regardless of arrival order.

    Files that are not a single JSON object are quarantined by name and never overwrite a record.
    """
    document = parse_object(
        F.col("content"), "id long, weight long, moves array<string>"
    )
    record = F.struct(
        "harvest_no",
        "fetched_at",
        F.col("document.id").alias("entity_id"),
        "document.weight",
        F.array_size("document.moves").alias("move_count"),
    )
    latest_records = (
        files.withColumn("document", evaluate_once(document))
        .dropna(subset="document")
        .groupBy("file_name")
        .agg(F.max(record).alias("newest"), F.count("*").alias("copies_seen"))
        .select("file_name", "newest.*", "copies_seen")
    )
    return StreamOutput(
        job.upsert("creatures", latest_records, ["file_name"]),
        job.append("creatures_quarantine", filter_invalid_documents(files)),
    )
