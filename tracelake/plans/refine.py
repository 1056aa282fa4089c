"""Refine reports through the lake's zones. Invalid records are quarantined rather than dropped."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions import fields
from tracelake.functions.json_text import PARSED
from tracelake.operators.traces import deduplicate_reports
from tracelake.plans.checks import require_equal
from tracelake.plans.landing import (
    CRASH_FOLDER,
    is_new_raw_folder,
    land_raw_files,
    resolve_raw_folder,
)
from tracelake.session import run_concurrently
from tracelake.sources.documents import validate_documents, filter_invalid_documents
from tracelake.sources.files import (
    FolderLike,
    filter_data_files,
    list_folder,
    repartition_and_read_files,
)
from tracelake.sources.lake import BRONZE, GOLD, SILVER, Lake


class RefineResult(NamedTuple):
    """The silver table and its quarantine table."""

    reports: DataFrame
    quarantine: DataFrame


def silver_columns() -> dict[str, Column]:
    """Return the typed column expressions for a silver report, keyed by column name."""
    return {
        "occurred_at": fields.occurred_at(),
        "event_date": fields.event_date(),
        "ip": fields.ip(),
        "account": fields.account(),
        "table_name": fields.table_name(),
        "error_class": fields.error_class(),
        "frame_count": F.coalesce(
            F.array_size(fields.stack_frame_field("LineNumber")), F.lit(0)
        ),
    }


def refine_stage(
    lake: Lake, staged_df: DataFrame, table: str = "reports"
) -> RefineResult:
    """Deduplicate staged reports and write each to either a silver table or its quarantine table.

    Valid reports are written as typed columns. Invalid reports keep all their original columns
    and get a ``reason`` of ``bad_time`` or ``no_error``.
    """
    reason = F.when(fields.event_date().isNull(), "bad_time").when(
        F.isnull("Error"), "no_error"
    )
    validated_df = staged_df.withColumn("reason", reason)
    valid_df = deduplicate_reports(
        validated_df.filter(F.isnull("reason")), **silver_columns()
    )
    invalid_df = validated_df.filter(F.isnotnull("reason")).dropDuplicates(
        ["report_id"]
    )
    result = _write_silver(lake, table, valid_df, invalid_df)

    written_ids_df = result.reports.select("report_id").union(
        result.quarantine.select("report_id")
    )
    mismatches_df = (
        written_ids_df.withColumn("is_stored", F.lit(True))
        .union(staged_df.select("report_id", F.lit(False)))
        .groupBy("report_id")
        .agg(F.count_if("is_stored").alias("stored"), F.count("*").alias("rows"))
        .filter((F.col("stored") != 1) | (F.col("rows") == 1))
    )
    require_equal("reports not stored exactly once", mismatches_df.count(), 0)
    return result


def raw_to_gold(
    lake: Lake,
    export: FolderLike | None = None,
    raw_folder: str = CRASH_FOLDER,
    landed_only: bool = False,
) -> DataFrame:
    """Land ``export`` if given, rebuild bronze, silver and gold, and return the gold table."""
    if export:
        landed_only = landed_only or is_new_raw_folder(lake, raw_folder)
        land_raw_files(lake, export, raw_folder, read_back=False)
    raw_to_bronze(lake, resolve_raw_folder(lake, raw_folder, landed_only))
    bronze_to_silver(lake)
    return silver_to_gold(lake)


def raw_to_bronze(lake: Lake, folder: FolderLike) -> None:
    """Parse the raw files into ``crashes`` and record invalid files in ``crashes_quarantine``."""
    listing_df = filter_data_files(list_folder(lake.spark, folder))
    parsed_df = validate_documents(
        repartition_and_read_files(listing_df, folder)
    ).filter(F.col("status") == PARSED)
    content_hash = F.sha2("content", 256).alias("content_sha256")
    bronze_df = lake.overwrite_table(
        BRONZE, "crashes", parsed_df.select("path", content_hash, "document.*")
    )
    # Re-read only the few rejected files to determine why they failed.
    rejected_df = repartition_and_read_files(
        listing_df.join(bronze_df, "path", "left_anti"), folder
    )
    lake.overwrite_table(
        BRONZE, "crashes_quarantine", filter_invalid_documents(rejected_df)
    )


def bronze_to_silver(lake: Lake) -> None:
    """Write typed rows deduplicated by content hash; quarantine reports with no valid timestamp."""
    columns = silver_columns()
    typed_df = lake.table(BRONZE, "crashes").withColumns(columns)
    valid_df = typed_df.dropna(subset="event_date").select("content_sha256", *columns)
    invalid_df = typed_df.filter(F.isnull("event_date")).select(
        "path", "OccurredOn", F.lit("bad_time").alias("reason")
    )
    _write_silver(lake, "crashes", valid_df.distinct(), invalid_df)


def silver_to_gold(lake: Lake) -> DataFrame:
    """Write report, distinct IP and account counts per day and error class to ``daily_errors``."""
    summary_df = (
        lake.table(SILVER, "crashes")
        .groupBy("event_date", "error_class")
        .agg(
            F.count("*").alias("report_count"),
            F.count_distinct("ip").alias("ips"),
            F.count_distinct("account").alias("accounts"),
        )
    )
    return lake.overwrite_table(GOLD, "daily_errors", summary_df)


def _write_silver(
    lake: Lake, table: str, reports_df: DataFrame, quarantine_df: DataFrame
) -> RefineResult:
    # Rebalancing writes one file per small date partition and splits skewed ones across tasks.
    rebalanced_df = reports_df.hint("rebalance", "event_date")
    return RefineResult(
        *run_concurrently(
            lake.spark,
            lambda: lake.overwrite_table(SILVER, table, rebalanced_df, ["event_date"]),
            lambda: lake.overwrite_table(SILVER, f"{table}_quarantine", quarantine_df),
        )
    )
