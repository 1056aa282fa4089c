"""Queries that inspect an export's files before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions import fields
from tracelake.functions.json_text import PARSED
from tracelake.functions.paths import is_hidden
from tracelake.operators import incidents, json_trees
from tracelake.sources import documents
from tracelake.sources.datasets import export_location
from tracelake.sources.files import open_export


def filter_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the export's top-level ``.json`` files and their sizes."""
    size = F.octet_length("content").cast("long")
    return _read_json_files(spark, data_dir).select("path", size.alias("size_bytes"))


def scan_json_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ``.json`` file's parse status, with the error class for valid reports."""
    scan = documents.scan_json_tolerant(_read_json_files(spark, data_dir))
    parsed = scan.parsed.select(
        "path", F.lit(PARSED).alias("status"), fields.error_class().alias("error_class")
    )
    rejected = scan.rejected.withColumnRenamed("reason", "status")
    return parsed.unionByName(rejected, allowMissingColumns=True)


def extract_incident_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each report's raw timestamp, account and table, and derive its event date."""
    validated = documents.validate_documents(
        _read_json_files(spark, data_dir), incidents.INCIDENT_KEYS_SCHEMA
    )
    reports = validated.filter(F.col("status") == PARSED).select("path", "document.*")
    return incidents.incident_fields(reports, "path")


def discover_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field path in the export's reports with its inferred type."""
    return json_trees.discover_schema(
        _read_json_files(spark, data_dir).filter(~is_hidden(F.col("path")))
    )


def _read_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_export(spark, export_location(data_dir), json_only=True)
