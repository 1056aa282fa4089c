"""Read and write folders of many small files as DataFrames.

Spark's file sources keep the whole listing in one process and silently skip empty and hidden
files. Here a listing is a DataFrame, ``(path, size_bytes, modified_at)``, that can be filtered,
numbered and joined before any file is opened. All listing, reading and writing runs on executors.

A *file set* is a DataFrame ``(path, modified_at, content)``. ``content`` is a string that holds
the file's raw bytes, whether or not they are valid UTF-8.
"""

from __future__ import annotations

import hashlib
import math
import posixpath
import sys
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tracelake import schemas
from tracelake.functions.paths import is_data_file, is_folder_marker, is_top_level_json
from tracelake.operators.ordering import with_global_row_number
from tracelake.scratch import release, store, store_measured
from tracelake.session import ARROW_BATCH_BYTES, small_arrow_batches, task_slots
from tracelake.sources.storage import Entry, Folder, to_uri

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACKED_MARKER = "_packed_files"

_ENTRY_SCHEMA = "path string, is_folder boolean, size_bytes long, modified_micros long"
_ENTRIES_PER_BATCH = 10_000
# Opening a folder costs one request, the same as listing a page of this many entries.
_ENTRIES_PER_REQUEST = 1000
_MAX_ENTRIES_PER_TASK = 20_000
_FEWEST_FILES_PER_TASK = 200
_MOST_FILES_PER_TASK = 5000


@dataclass(frozen=True)
class Inventoried:
    """A folder with a Parquet inventory table that jobs read instead of listing the folder.

    Object stores paginate a folder's listing sequentially, which is too slow for hundreds of
    millions of files without subfolders. The inventory has the listing columns, as do landing
    manifests and object store inventories. Duplicate paths resolve to the latest row.
    """

    location: str
    inventory: str

    def __fspath__(self) -> str:
        return to_uri(self.location)


FolderLike = str | Inventoried


def list_folder(
    spark: SparkSession, folder: FolderLike, recursive: bool = True
) -> DataFrame:
    """Return a snapshot listing of the files under ``folder``, including empty and hidden ones."""
    return _build_listing(spark, folder, recursive)[0]


@contextmanager
def listed(
    spark: SparkSession, folder: FolderLike, recursive: bool = True
) -> Iterator[DataFrame]:
    """Like :func:`list_folder`, but release scratch tables on exit. Use for repeated listings."""
    listing, scratch_tables = _build_listing(spark, folder, recursive)
    try:
        yield listing
    finally:
        release(*scratch_tables)


def _build_listing(
    spark: SparkSession, folder: FolderLike, recursive: bool
) -> tuple[DataFrame, list[DataFrame]]:
    if isinstance(folder, Inventoried):
        reader = spark.read.schema(schemas.LISTING_SCHEMA)
        inventory_df = reader.parquet(
            to_uri(folder.inventory), recursiveFileLookup=True
        )
        latest = F.max(F.struct("modified_at", "size_bytes")).alias("latest")
        files = inventory_df.filter(
            F.lit(recursive) | ~F.col("path").contains("/")
        ).groupBy("path")
        return (
            files.agg(latest).select("path", "latest.size_bytes", "latest.modified_at"),
            [],
        )
    entry_dfs = list(_walk_distributed(spark, folder, recursive))
    files = reduce(DataFrame.union, entry_dfs).filter(~F.col("is_folder"))
    modified_at = F.timestamp_micros("modified_micros").alias("modified_at")
    return files.select("path", "size_bytes", modified_at), entry_dfs


def _walk_distributed(
    spark: SparkSession, folder: str, recursive: bool
) -> Iterator[DataFrame]:
    """Yield materialized DataFrames of the entries under ``folder``, one per listing job.

    Each task traverses its folders until it exhausts its listing budget. Unvisited subfolders
    are repartitioned across the cluster for the next job.
    """
    folder = to_uri(folder)
    if not Folder(folder).exists():
        raise FileNotFoundError(folder)

    def list_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = Folder(folder)
        subfolders = (path for batch in batches for path in batch["path"].to_pylist())
        entries = (entry for path in subfolders for entry in _walk(source, path))
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.record_batch(dict(zip(Entry._fields, zip(*chunk))))

    pending_df = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    while True:
        entries_df, metrics = store_measured(
            pending_df.mapInArrow(list_entries, _ENTRY_SCHEMA),
            folders=F.count_if("is_folder"),
        )
        yield entries_df
        if not recursive or not metrics["folders"]:
            return
        num_partitions = min(metrics["folders"], 4 * task_slots(spark))
        pending_df = (
            entries_df.filter("is_folder").select("path").repartition(num_partitions)
        )


def _walk(source: Folder, start_path: str) -> Iterator[Entry]:
    """Walk ``start_path`` within the listing budget, yielding files and unvisited folders."""
    queue = deque([Entry(start_path, True, 0, 0)])
    cost = 0
    while queue and cost < _MAX_ENTRIES_PER_TASK:
        for entry in source.entries(queue.popleft().path):
            cost += _ENTRIES_PER_REQUEST if entry.is_folder else 1
            if entry.is_folder and cost < _MAX_ENTRIES_PER_TASK:
                queue.append(entry)
            else:
                yield entry
    yield from queue


def list_from_inventory(inventory_df: DataFrame, prefix: str) -> DataFrame:
    """Build the listing of the folder ``prefix`` from an object store inventory."""
    key = F.col("object_key")
    return inventory_df.filter(key.startswith(prefix) & ~is_folder_marker(key)).select(
        F.substr(key, F.lit(len(prefix) + 1)).alias("path"), "size_bytes", "modified_at"
    )


def read_files(listing: DataFrame, folder: str) -> DataFrame:
    """Add each file's ``content`` to ``listing``, using one task per listing partition."""
    folder = to_uri(folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = Folder(folder)
        for batch in batches:
            for chunk in _split_batch_by_size(batch):
                contents = source.each(source.read, chunk["path"].to_pylist())
                yield chunk.append_column("content", pa.array(contents, pa.binary()))

    schema = StructType([*listing.schema, StructField("content", BinaryType())])
    return listing.mapInArrow(read_partition, schema).withColumn(
        "content", F.col("content").cast("string")
    )


def _split_batch_by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    start = chunk_bytes = 0
    for index, size in enumerate(batch["size_bytes"].to_pylist()):
        if index > start and chunk_bytes + size > ARROW_BATCH_BYTES:
            yield batch.slice(start, index - start)
            start, chunk_bytes = index, 0
        chunk_bytes += size
    yield batch.slice(start)


def repartition_and_read_files(listing: DataFrame, folder: str) -> DataFrame:
    """Repartition ``listing`` by file count, then read it with :func:`read_files`."""
    return read_files(repartition_by_file_count(listing, listing.count()), folder)


def repartition_by_file_count(
    files: DataFrame, num_files: int, min_files_per_task: int = _FEWEST_FILES_PER_TASK
) -> DataFrame:
    """Repartition by file count, which determines the cost of opening the files.

    Spark sizes partitions by bytes, and would give one task millions of small files.
    """
    target_parallelism = min(
        task_slots(files.sparkSession), num_files // min_files_per_task
    )
    num_partitions = max(
        1, target_parallelism, math.ceil(num_files / _MOST_FILES_PER_TASK)
    )
    return files.repartition(num_partitions, "path")


def read_paths(spark: SparkSession, locations: list[str]) -> DataFrame:
    """Read the given files into ``(path, content)`` rows, with each location as ``path``."""
    resolved = [
        (str(location), *posixpath.split(to_uri(location))) for location in locations
    ]

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder_cache: dict[str, Folder] = {}
        for batch in batches:
            for file in batch.to_pylist():
                if file["folder"] not in folder_cache:
                    folder_cache[file["folder"]] = Folder(file["folder"])
                content = folder_cache[file["folder"]].read(file["name"])
                yield pa.record_batch({"path": [file["path"]], "content": [content]})

    return (
        spark.createDataFrame(resolved, "path string, folder string, name string")
        .mapInArrow(read_partition, "path string, content binary")
        .withColumn("content", F.col("content").cast("string"))
    )


def open_export(
    spark: SparkSession,
    location: FolderLike,
    json_only: bool = False,
    first: int | None = None,
    without: DataFrame | None = None,
) -> DataFrame:
    """Load an export as a file set, from either a folder of files or a Parquet table.

    A table is detected by its ``.parquet`` suffix or by the marker file that compaction writes.
    ``json_only`` keeps only top-level ``.json`` files, ``first`` limits the number of files in path
    order, and ``without`` lists paths to exclude. In a folder, excluded files are never opened.
    """
    is_packed = to_uri(location).endswith(".parquet") or Folder(location).exists(
        PACKED_MARKER
    )
    if is_packed:
        files = spark.read.schema(schemas.FILE_SET_SCHEMA).parquet(to_uri(location))
    else:
        files = list_folder(spark, location, recursive=not json_only)
    if json_only:
        files = filter_json_files(files)
    if first is not None:
        ranked_df = with_global_row_number(files.select("path"), ["path"], "place")
        files = files.join(
            store(ranked_df.filter(F.col("place") <= first)), "path", "left_semi"
        )
    if without is not None:
        files = files.join(without, "path", "left_anti")
    return files if is_packed else repartition_and_read_files(files, location)


def filter_json_files(files: DataFrame) -> DataFrame:
    """Filter a listing or file set to top-level ``.json`` files."""
    return files.filter(is_top_level_json(F.col("path")))


def filter_data_files(files: DataFrame) -> DataFrame:
    """Filter empty and hidden files out of a listing or file set."""
    size = (
        F.col("size_bytes")
        if "size_bytes" in files.columns
        else F.octet_length("content")
    )
    return files.filter(is_data_file(F.col("path"), size))


def write_files(
    files: DataFrame,
    folder: str,
    keep_times: bool = False,
    read_back: bool = False,
    keep: Callable[[DataFrame], DataFrame] = store,
) -> DataFrame:
    """Write each ``(path, content)`` row as a file under ``folder``, overwriting existing files.

    Returns the manifest ``(path, size_bytes, sha256)``, materialized by ``keep``, once all files
    are written. It describes the bytes sent or, with ``read_back``, the bytes re-read from storage.
    A path that escapes the folder fails the job. A retried task rewrites the same files.
    """
    folder = to_uri(folder)
    Folder(folder).create()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = Folder(folder)
        for batch in batches:
            paths, contents, mtimes = (column.to_pylist() for column in batch.columns)
            target.each(target.write, paths, contents, mtimes)
            if read_back:
                contents = target.each(target.read, paths)
            yield pa.record_batch(
                {
                    "path": batch["path"],
                    "size_bytes": pa.array(map(len, contents), pa.int64()),
                    "sha256": pa.array(
                        (hashlib.sha256(c).hexdigest() for c in contents), pa.string()
                    ),
                }
            )

    mtime = F.unix_micros("modified_at") if keep_times else F.lit(None).cast("long")
    df = files.select("path", F.col("content").cast("binary"), mtime.alias("modified"))
    with small_arrow_batches(files.sparkSession):
        return keep(
            df.mapInArrow(
                write_partition, "path string, size_bytes long, sha256 string"
            )
        )
