"""Queries that publish, refine, merge and export tables."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelake.operators import batches, traces
from tracelake.operators.traces import IP_ATTRIBUTE, IP_COLUMN
from tracelake.plans import publish, refine
from tracelake.plans.entities import load_harvest
from tracelake.plans.ingest import LoadSettings, run_load
from tracelake.plans.merges import DailyAccountSummary, IpSummary
from tracelake.queries.entities import LATEST_HARVEST
from tracelake.reports import clients
from tracelake.scratch import new_scratch_folder
from tracelake.session import run_concurrently
from tracelake.sources import catalog, csv_files
from tracelake.sources.datasets import (
    COLLECTION_TABLES,
    export_location,
    read_harvested_files,
    read_staged_reports,
)
from tracelake.sources.lake import BRONZE, SILVER, Lake
from tracelake.sources.stage import Stage

STAGE_FORMATS = {"parquet": "snappy", "json": "gzip", "csv": "gzip"}
SECOND_CHUNK_START = datetime(2024, 3, 1, tzinfo=timezone.utc)
SECOND_MERGE_START = datetime(2024, 3, 20, 12, tzinfo=timezone.utc)
OUTPUT_FILE_COUNT = 200

FRAMES_PER_HOST_AND_METHOD_SQL = f"""
    SELECT RequestHostName, RequestHttpMethod, count(*) AS frame_rows,
           count(DISTINCT RequestIpAddress) AS ips, count(DISTINCT QueryString['lac']) AS accounts
    FROM {publish.TRACE_TABLE}
    GROUP BY RequestHostName, RequestHttpMethod
    ORDER BY frame_rows DESC
"""


def ip_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default CSV report on the narrow table: staged row counts per IP address."""
    lake = Lake.scratch(spark)
    _publish_narrow_table(lake, data_dir)
    return run_load(lake, "sql")


def run_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run custom SQL on the wide table to count frames, IPs and accounts per host and method."""
    lake = Lake.scratch(spark)
    publish.publish_stage(lake, read_staged_reports(spark, data_dir))
    return run_load(lake, "sql", LoadSettings(sql=FRAMES_PER_HOST_AND_METHOD_SQL))


def flatten_error_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten staged reports to one row per stack frame, with error and request fields."""
    return _flatten_wide_table(
        traces.flatten_error_traces(read_staged_reports(spark, data_dir))
    )


def publish_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the wide trace table from the stage and read it back by name."""
    table = publish.publish_stage(
        Lake.scratch(spark), read_staged_reports(spark, data_dir)
    )
    return _flatten_wide_table(catalog.scan_table(spark, table.name))


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the narrow trace table and read it back by name."""
    return catalog.scan_table(
        spark, _publish_narrow_table(Lake.scratch(spark), data_dir)
    )


def table_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the narrow trace table."""
    return catalog.table_row_count(
        spark, _publish_narrow_table(Lake.scratch(spark), data_dir)
    )


def preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of a published table, ordered by ``report_id``."""
    lake = Lake.scratch(spark)
    lake.overwrite_table(
        SILVER, "addresses", _select_ip_addresses(read_staged_reports(spark, data_dir))
    )
    table_name = lake.table_name(SILVER, "addresses")
    return catalog.preview_table(spark, table_name, order_by=["report_id"])


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of each row's IP address, then overwrite it with the counts per address."""
    lake = Lake.scratch(spark)
    addresses = _select_ip_addresses(read_staged_reports(spark, data_dir))
    lake.overwrite_table(SILVER, "addresses", addresses)
    return lake.overwrite_table(SILVER, "addresses", clients.ip_frequency(addresses))


def split_into_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each staged row to one of ten random batches."""
    return batches.split_into_batches(
        _select_ip_addresses(read_staged_reports(spark, data_dir))
    ).rows


def append_table_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trace table in ten random batches and return rows with batch number and size."""
    lake = Lake.scratch(spark)
    addresses = _select_ip_addresses(read_staged_reports(spark, data_dir))
    batch_sizes = publish.append_table_batches(
        lake, publish.TRACE_TABLE, addresses, keep_batch_no=True
    )
    batch_size = F.element_at(F.lit(batch_sizes), F.col("batch_no")).cast("long")
    return lake.table(SILVER, publish.TRACE_TABLE).withColumn("batch_rows", batch_size)


def repartition_for_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the stage evenly into a fixed number of files and count the rows per file."""
    folder = new_scratch_folder(spark, "spread")
    addresses = _select_ip_addresses(read_staged_reports(spark, data_dir))
    batches.repartition_for_write(addresses, OUTPUT_FILE_COUNT).write.parquet(folder)
    # The unpartitioned window is safe: its input has only one row per file.
    return (
        spark.read.schema(addresses.schema)
        .parquet(folder)
        .groupBy("_metadata.file_name")
        .agg(F.count("*").alias("row_count"))
        .select(
            F.row_number().over(Window.orderBy("file_name")).alias("file_no"),
            "row_count",
        )
    )


def append_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two chunks to a stage in each of three formats and count rows per format and IP."""
    reports = read_staged_reports(spark, data_dir)
    in_first_chunk = F.col("received_at") < SECOND_CHUNK_START

    def round_trip_stage(file_format: str) -> DataFrame:
        stage = Stage(
            new_scratch_folder(spark, "stage"), file_format, STAGE_FORMATS[file_format]
        )
        for chunk_filter in (in_first_chunk, ~in_first_chunk):
            stage.append(_select_ip_addresses(reports.filter(chunk_filter)))
        staged = stage.read(spark, _select_ip_addresses(reports).schema)
        return staged.select(F.lit(file_format).alias("stage_format"), IP_COLUMN)

    staged_dfs = run_concurrently(
        spark, *(partial(round_trip_stage, name) for name in STAGE_FORMATS)
    )
    combined = reduce(DataFrame.union, staged_dfs)
    return combined.groupBy(*combined.columns).agg(F.count("*").alias("IpCount"))


def export_csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the IP digest, which has multiline text and an array, through one CSV file."""
    digest = clients.ip_digest(read_staged_reports(spark, data_dir))
    records = csv_files.export_csv_report(digest, new_scratch_folder(spark, "report"))
    # A multiline CSV file is read as a single partition, so the IDs follow file order.
    return records.select((F.monotonically_increasing_id() + 1).alias("row_no"), "*")


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both trace tables and the three entity tables, then return the catalog inventory."""
    lake = Lake.scratch(spark)
    reports = read_staged_reports(spark, data_dir)

    def load_entities(collection: str) -> None:
        files = read_harvested_files(spark, data_dir, collection)
        load_harvest(
            lake, files.filter(F.col("harvest_no") == LATEST_HARVEST), collection
        )

    run_concurrently(
        spark,
        lambda: publish.publish_stage(lake, reports, table="error_frames"),
        lambda: _publish_narrow_table(lake, data_dir),
        *(partial(load_entities, collection) for collection in COLLECTION_TABLES),
    )
    spark.catalog.cacheTable(lake.table_name(BRONZE, "types"))
    return catalog.catalog_inventory(
        spark, [lake.database(SILVER), lake.database(BRONZE)]
    )


def silver_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the silver and quarantine tables: one row per staged report, with its ``status``."""
    refined = refine.refine_stage(
        Lake.scratch(spark), read_staged_reports(spark, data_dir)
    )
    typed_columns = (
        column.alias(name) for name, column in refine.silver_columns().items()
    )
    quarantined = refined.quarantine.select(
        "report_id", F.col("reason").alias("status"), *typed_columns
    )
    return quarantined.unionByName(refined.reports.withColumn("status", F.lit("ok")))


def raw_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the export through all four zones into a daily summary per error class."""
    return refine.raw_to_gold(Lake.scratch(spark), export_location(data_dir))


def merge_export_into_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the persisted IP summary from the stage, then merge in the export's counts."""
    summary = IpSummary(Lake.scratch(spark))
    summary.merge_reports(read_staged_reports(spark, data_dir), "stage")
    return summary.merge_export(export_location(data_dir))


def merge_late_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily errors per account after a second merge, which includes late-arriving data."""
    summary = DailyAccountSummary(Lake.scratch(spark))
    reports = read_staged_reports(spark, data_dir)
    summary.merge_arrivals(reports, before=SECOND_MERGE_START)
    merge_result = summary.merge_arrivals(reports)
    return merge_result.withColumnRenamed("old_count", "first_count").drop(
        "added_count"
    )


def _select_ip_addresses(reports: DataFrame) -> DataFrame:
    return traces.project_attribute(reports, IP_ATTRIBUTE, IP_COLUMN, "report_id")


def _publish_narrow_table(lake: Lake, data_dir: str) -> str:
    addresses = traces.project_attribute(read_staged_reports(lake.spark, data_dir))
    return publish.publish_stage(lake, addresses, IP_COLUMN).name


def _flatten_wide_table(wide: DataFrame) -> DataFrame:
    """Flatten the wide table's stack frame struct and extract the most used key of each map."""
    return wide.select(
        "ErrorMessage",
        "ErrorClassName",
        "ErrorFileName",
        "StackTrace.LineNumber",
        F.col("StackTrace.ClassName").alias("FrameClassName"),
        F.col("StackTrace.FileName").alias("FrameFileName"),
        "StackTrace.MethodName",
        "MachineName",
        "RequestHostName",
        "RequestUrl",
        "RequestHttpMethod",
        "RequestIpAddress",
        F.col("QueryString")["lac"].alias("lac"),
        F.col("Headers")["User-Agent"].alias("user_agent"),
        F.col("Data")["GEOIP_COUNTRY_CODE"].alias("country"),
    )
