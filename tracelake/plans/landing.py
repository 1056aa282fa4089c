"""Ingest an export into the lake without modifying its contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tracelake import schemas
from tracelake.operators.batches import repartition_for_write
from tracelake.plans.checks import require_equal
from tracelake.sources.files import (
    PACKED_MARKER,
    FolderLike,
    Inventoried,
    filter_data_files,
    list_folder,
    open_export,
    write_files,
)
from tracelake.sources.lake import BRONZE, RAW, STAGE, Lake
from tracelake.sources.stage import Stage
from tracelake.sources.storage import Folder

CRASH_FOLDER = "crashes"


def resolve_raw_folder(
    lake: Lake, raw_folder: str = CRASH_FOLDER, landed_only: bool = False
) -> FolderLike:
    """Return the raw zone folder that jobs should read from.

    Every landing run saves a manifest. Set ``landed_only`` if nothing else writes to the folder:
    the manifests then serve as its file inventory, which avoids listing the folder.
    """
    location = lake.folder(RAW, raw_folder)
    return (
        Inventoried(location, _manifest_stage(lake, raw_folder).location)
        if landed_only
        else location
    )


def is_new_raw_folder(lake: Lake, raw_folder: str) -> bool:
    """Return whether neither the raw folder nor its manifests exist yet.

    If so, the manifest of the next landing run will match the folder's contents exactly.
    """
    locations = (
        Folder(lake.folder(RAW, raw_folder)),
        _manifest_stage(lake, raw_folder),
    )
    return not any(location.exists() for location in locations)


def _manifest_stage(lake: Lake, raw_folder: str) -> Stage:
    return Stage(lake.folder(STAGE, f"{raw_folder}.manifests"))


def land_files(
    lake: Lake, files_df: DataFrame, raw_folder: str, read_back: bool = False
) -> DataFrame:
    """Copy a file set into a raw zone folder, creating any missing zones.

    Returns the manifest: ``path``, ``object_key``, ``size_bytes`` and ``sha256``.
    """

    def save_manifest(manifest_df: DataFrame) -> DataFrame:
        timestamped_df = manifest_df.withColumn("modified_at", F.current_timestamp())
        return (
            _manifest_stage(lake, raw_folder)
            .append(timestamped_df)
            .read(lake.spark, timestamped_df.schema)
        )

    lake.create_zones()
    return write_files(
        files_df, lake.folder(RAW, raw_folder), read_back=read_back, keep=save_manifest
    ).select(
        "path",
        F.concat(F.lit(f"{RAW}/{raw_folder}/"), "path").alias("object_key"),
        "size_bytes",
        "sha256",
    )


def land_raw_files(
    lake: Lake,
    export: FolderLike,
    raw_folder: str = CRASH_FOLDER,
    only_missing: bool = False,
    read_back: bool = True,
    max_files: int | None = None,
    landed_only: bool = False,
) -> DataFrame:
    """Copy an export's files, or only the first ``max_files``, and return their manifest.

    Existing files with the same key are overwritten, unless ``only_missing`` is set to resume an
    interrupted run. See :func:`resolve_raw_folder` for ``landed_only``. Disable ``read_back`` to
    avoid re-reading each copied file to build the manifest.
    """
    target = resolve_raw_folder(lake, raw_folder, landed_only)
    has_previous_run = (
        _manifest_stage(lake, raw_folder) if landed_only else Folder(target)
    ).exists()
    landed_df = (
        list_folder(lake.spark, target) if only_missing and has_previous_run else None
    )
    files_df = open_export(lake.spark, export, first=max_files, without=landed_df)
    return land_files(lake, files_df, raw_folder, read_back)


def compact_raw_files(
    lake: Lake, export: FolderLike, table: str = "report_files"
) -> DataFrame:
    """Compact an export's small files into a bronze table of a few large files and return it.

    Every file can be restored from the table. Any job can read the table's location in place of
    the export, which avoids opening one object per report. The export itself is left in place.
    """
    metrics = (
        F.count("*").alias("files"),
        F.sum(F.octet_length("content")).alias("bytes"),
    )
    observation = Observation()
    files_df = filter_data_files(open_export(lake.spark, export)).select(
        *schemas.FILE_SET_SCHEMA.names
    )
    compacted_df = lake.overwrite_table(
        BRONZE, table, repartition_for_write(files_df).observe(observation, *metrics)
    )
    require_equal(
        f"totals of {table}",
        compacted_df.agg(*metrics).first().asDict(),
        observation.get,
    )
    Folder(lake.folder(BRONZE, table)).write(PACKED_MARKER, b"")
    return compacted_df
