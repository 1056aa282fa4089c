"""Publish the trace table that users query.

The table is either *narrow*, with one selected attribute and one row per report, or *wide*, with
twelve columns and one row per stack frame. A row count therefore counts reports in the narrow
table and stack frames in the wide one.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from tracelake.operators.batches import repartition_for_write, split_into_batches
from tracelake.operators.traces import flatten_error_traces, project_columns
from tracelake.plans.checks import require_equal
from tracelake.plans.landing import CRASH_FOLDER, land_files
from tracelake.sources.catalog import preview_table, table_row_count
from tracelake.sources.documents import parse_documents
from tracelake.sources.files import (
    filter_data_files,
    open_export,
    repartition_and_read_files,
)
from tracelake.sources.lake import RAW, SILVER, Lake

log = logging.getLogger(__name__)

TRACE_TABLE = "error_traces"


class PublishResult(NamedTuple):
    """A published table's qualified name, with its row count and a preview read back from it."""

    name: str
    row_count: int
    preview: list[Row]


def publish_stage(
    lake: Lake,
    staged_df: DataFrame,
    columns: str | Sequence[str] | None = None,
    table: str = TRACE_TABLE,
    batches: int = 1,
    files: int | None = None,
) -> PublishResult:
    """Rebuild a silver table from staged rows: narrow if ``columns`` is given, otherwise wide.

    By default this is a single write with no shuffle. ``files`` repartitions the rows into that
    many output files, and ``batches`` loads them in that many separate appends.
    """
    if columns:
        traces_df = project_columns(
            staged_df, *[columns] if isinstance(columns, str) else columns
        )
    else:
        traces_df = flatten_error_traces(staged_df)
    if files:
        traces_df = repartition_for_write(traces_df, files)

    if batches > 1:
        rows_written = sum(append_table_batches(lake, table, traces_df, batches))
    else:
        observation = Observation()
        lake.overwrite_table(
            SILVER, table, traces_df.observe(observation, F.count("*").alias("rows"))
        )
        rows_written = observation.get["rows"]

    name = lake.table_name(SILVER, table)
    require_equal(
        f"rows of {name}",
        table_row_count(lake.spark, name).first().row_count,
        rows_written,
    )
    log.info("published %d rows as %s", rows_written, name)
    return PublishResult(name, rows_written, preview_table(lake.spark, name).collect())


def append_table_batches(
    lake: Lake,
    table: str,
    df: DataFrame,
    batches: int = 10,
    keep_batch_no: bool = False,
) -> list[int]:
    """Truncate a silver table, append ``df`` in random batches, and return the batch sizes."""
    split = split_into_batches(df, batches)
    columns = [*df.columns, "batch_no"] if keep_batch_no else df.columns
    lake.overwrite_table(SILVER, table, project_columns(split.rows, *columns).limit(0))
    for batch_no, batch_size in enumerate(split.sizes, start=1):
        batch_df = split.rows.filter(F.col("batch_no") == batch_no)
        lake.append_table(SILVER, table, project_columns(batch_df, *columns))
        log.info(
            "appended batch %d of %d to %s: %d rows",
            batch_no,
            batches,
            table,
            batch_size,
        )
    return split.sizes


def load_trace_table(
    lake: Lake, export: str, raw_folder: str = CRASH_FOLDER, table: str = TRACE_TABLE
) -> PublishResult:
    """Land an export's ``.json`` files and publish them as the wide table, without staging.

    This saves a write when the export is small enough to reload in full if the job is interrupted.
    """
    manifest_df = land_files(
        lake, open_export(lake.spark, export, json_only=True), raw_folder
    )
    listing_df = filter_data_files(manifest_df.select("path", "size_bytes"))
    files_df = repartition_and_read_files(listing_df, lake.folder(RAW, raw_folder))
    return publish_stage(lake, parse_documents(files_df), table=table)
