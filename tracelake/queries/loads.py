"""Queries that ingest an export of crash reports and monitor the load."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracelake.operators import profiling
from tracelake.plans import landing, publish
from tracelake.plans.ingest import LoadSettings, ReportLoad, run_load
from tracelake.reports import clients, loads
from tracelake.sources.datasets import (
    export_location,
    read_table,
    read_staged_reports,
    read_store_listing,
)
from tracelake.sources.inference import coerce_to_type, is_non_empty, key_of
from tracelake.sources.lake import RAW, Lake

STORE_URI = "s3a://lake"
RAW_PREFIX = f"{RAW}/{landing.CRASH_FOLDER}/"
TRIAL_FILE_COUNT = 2000

# The attributes that this library's analyses depend on.
KEY_ATTRIBUTES = (
    "Error.Message",
    "Error.ClassName",
    "MachineName",
    "Request.HostName",
    "Request.Url",
    "Request.IpAddress",
    "Request.QueryString.lac",
    "UserCustomData.tableName",
    "User.Identifier",
    "OccurredOn",
)
DYNAMIC_KEY_MAPS = (
    "Request.QueryString",
    "Request.Headers",
    "Request.Data",
    "UserCustomData",
)


def ingest_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, stage and publish the export, producing a CSV of report counts per IP address."""
    return run_load(
        Lake.scratch(spark), "ingest", LoadSettings(export_location(data_dir))
    )


def ingest_wide_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export with full reports staged, and count stack frames per IP address."""
    settings = LoadSettings(export_location(data_dir), attribute=None)
    return run_load(Lake.scratch(spark), "ingest", settings)


def limit_trial_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial load of the first ``TRIAL_FILE_COUNT`` listed files and return its report."""
    settings = LoadSettings(export_location(data_dir), file_limit=TRIAL_FILE_COUNT)
    return run_load(Lake.scratch(spark), "ingest", settings)


def resume_from_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a load just past the midpoint of the file listing and return the staged rows."""
    position = read_table(spark, data_dir, "report_files").count() // 2 + 1
    lake = Lake.scratch(spark)
    settings = LoadSettings(export_location(data_dir), position=position)
    run_load(lake, "ingest", settings)
    return ReportLoad(lake, settings).staged().withColumnRenamed("source_file", "path")


def ingest_in_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and stage the export without publishing, and return each file's IP address."""
    return _stage_export(spark, data_dir, LoadSettings()).withColumnRenamed(
        "source_file", "path"
    )


def project_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per user agent, using a separate stage that holds only that header."""
    settings = LoadSettings(
        attribute="Request.Headers.User-Agent",
        alias="UserAgent",
        stage_folder="user_agents",
        track_files=False,
    )
    staged = _stage_export(spark, data_dir, settings)
    return staged.groupBy("UserAgent").agg(F.count("*").alias("report_count"))


def ingest_undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's non-empty keys and undeclared runtime metrics, using schema inference."""
    staged = _stage_export(spark, data_dir, LoadSettings(alias="ip", infer_schema=True))
    document = F.col("document")
    inferred_schema = staged.schema["document"].dataType
    target_schema = StructType.fromDDL(
        "Runtime struct<PeakBytes long, Load array<double>, Warm boolean>"
    )
    runtime = coerce_to_type(document, inferred_schema, target_schema)["Runtime"]
    non_empty_keys = (
        F.when(is_non_empty(document[field.name], field.dataType), key_of(field))
        for field in sorted(inferred_schema, key=key_of)
    )
    return staged.select(
        F.col("source_file").alias("path"),
        "ip",
        F.when(document.isNotNull(), F.concat_ws(",", *non_empty_keys)).alias(
            "filled_keys"
        ),
        runtime["PeakBytes"].alias("peak_bytes"),
        F.get(runtime["Load"], 0).alias("first_load"),
        runtime["Warm"].alias("warm"),
    )


def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the export to the raw zone and return the manifest."""
    return landing.land_raw_files(Lake.scratch(spark), export_location(data_dir))


def load_trace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into the wide table without staging and return its distinct IP addresses."""
    table = publish.load_trace_table(Lake.scratch(spark), export_location(data_dir))
    return clients.distinct_ips(spark.table(table.name))


def staged_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and files in the stage."""
    return loads.staged_row_count(read_staged_reports(spark, data_dir))


def list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw file's URI, restart position and chunk."""
    return loads.list_files(read_store_listing(spark, data_dir), STORE_URI, RAW_PREFIX)


def zone_storage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file counts and total bytes per zone and folder of the object store."""
    return loads.zone_storage_stats(read_store_listing(spark, data_dir))


def reconcile_raw_and_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were never staged, were staged repeatedly, or can no longer be reloaded."""
    listing = read_store_listing(spark, data_dir)
    staged = read_staged_reports(spark, data_dir)
    return loads.reconcile_raw_and_stage(listing, staged, RAW_PREFIX)


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize report arrival delays per day."""
    return loads.arrival_delays(read_staged_reports(spark, data_dir))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of the key attributes in the stage."""
    return profiling.field_completeness(
        read_staged_reports(spark, data_dir), KEY_ATTRIBUTES
    )


def request_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value cardinality of the map columns with dynamic keys."""
    return profiling.map_key_profile(
        read_staged_reports(spark, data_dir), DYNAMIC_KEY_MAPS
    )


def _stage_export(
    spark: SparkSession, data_dir: str, settings: LoadSettings
) -> DataFrame:
    load = ReportLoad(
        Lake.scratch(spark), replace(settings, export=export_location(data_dir))
    )
    load.land()
    load.ingest_in_chunks(fresh=True)
    return load.staged()
