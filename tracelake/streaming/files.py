"""Incremental ingestion of crash report files.

Spark's file source would retain every file name in a single process indefinitely. Instead, new
files are discovered with an anti-join and recorded in manifests. The manifests are the streaming
source, and tasks read the files that they list.

A streaming query runs one batch at a time, and a few thousand files cannot saturate a cluster, so a
large backlog is split into *shards*: concurrent queries, each with its own checkpoint.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake import schemas
from tracelake.functions.json_text import PARSED
from tracelake.sources.documents import validate_documents
from tracelake.sources.files import (
    FolderLike,
    filter_data_files,
    filter_json_files,
    listed,
    read_files,
    repartition_by_file_count,
)
from tracelake.sources.stage import Stage
from tracelake.sources.storage import Folder
from tracelake.sources.upserts import BatchTable
from tracelake.streaming.job import StreamJob, cached

_SHARD_NAMES = ("incoming_crashes", *(f"incoming_crashes.lane{i}" for i in range(1, 6)))
_BATCH_IDS_PER_SHARD = 10**12
_MIN_FILES_PER_TASK = 1250


class IngestedFiles(NamedTuple):
    """Tables of parsed reports with their ``path``, and of rejected files as ``(path, reason)``."""

    reports: BatchTable
    quarantine: BatchTable


def ingest_files(
    job: StreamJob, folder: FolderLike, files_per_batch: int = 5000
) -> IngestedFiles:
    """Ingest each top-level ``.json`` file that arrives in ``folder`` exactly once.

    Each batch has at most ``files_per_batch`` files, but shards may run batches concurrently.
    """
    spark = job.spark
    shards = [Stage(job.location(f"{name}.arrivals")) for name in _SHARD_NAMES]
    for shard in shards:
        Folder(shard.location).create()
    tables = IngestedFiles(
        job.batch_table("incoming_crashes", schemas.REPORT_WITH_PATH_SCHEMA),
        job.batch_table("incoming_crashes_quarantine", "path string, reason string"),
    )

    def discover_new_files() -> None:
        with listed(spark, folder, recursive=False) as listing:
            known_files = reduce(
                DataFrame.union,
                (shard.read(spark, schemas.LISTING_SCHEMA) for shard in shards),
            )
            new_files = filter_data_files(filter_json_files(listing)).join(
                known_files, "path", "left_anti"
            )
            with cached(new_files):
                _assign_files_to_shards(new_files, shards, files_per_batch)

    def write_batch(batch_id_offset: int, validated: DataFrame, batch_id: int) -> None:
        is_parsed = F.col("reason") == PARSED
        with cached(validated) as batch:
            tables.reports.write(batch.filter(is_parsed), batch_id_offset + batch_id)
            tables.quarantine.write(
                batch.filter(~is_parsed).coalesce(1), batch_id_offset + batch_id
            )

    job.at_every_trigger("incoming_crashes.arrivals", discover_new_files)
    for shard_index, (name, shard) in enumerate(zip(_SHARD_NAMES, shards)):
        if job.interval or shard.exists():
            manifests = job.watch_stage(
                shard.location, schemas.LISTING_SCHEMA, files_per_batch=1
            )
            manifests = repartition_by_file_count(
                manifests, files_per_batch, _MIN_FILES_PER_TASK
            )
            validated = validate_documents(read_files(manifests, folder))
            validated = validated.select(
                "path", F.col("status").alias("reason"), "document.*"
            )
            job.start(
                name,
                validated,
                partial(write_batch, shard_index * _BATCH_IDS_PER_SHARD),
            )
    return tables


def _assign_files_to_shards(
    new_files: DataFrame, shards: list[Stage], files_per_batch: int
) -> None:
    """Hash-partition new files by path and record each in one shard's manifests.

    If the job is interrupted, unrecorded files are rediscovered by the next listing.
    """
    file_count = new_files.count()
    shards = shards[: math.ceil(file_count / files_per_batch)]
    for shard_index, shard in enumerate(shards):
        shard_files = new_files.filter(
            F.pmod(F.xxhash64("path"), len(shards)) == shard_index
        )
        if not shard_files.isEmpty():
            num_partitions = 1 + file_count // len(shards) // 1_000_000
            shard.append(shard_files.repartition(num_partitions), files_per_batch)
