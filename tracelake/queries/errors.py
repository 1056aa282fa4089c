"""Queries on errors and their stack traces."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions import fields
from tracelake.models import families, table_guess
from tracelake.operators import traces
from tracelake.reports import errors, stacks
from tracelake.sources.datasets import read_staged_reports
from tracelake.sources.lake import GOLD, Lake

TRAINING_CUTOFF = datetime(2024, 4, 1, tzinfo=timezone.utc)

# The attributes that most often explain where an error group comes from.
CANDIDATE_DRIVER_ATTRIBUTES = (
    "Request.IpAddress",
    "Request.QueryString.lac",
    "Request.Headers.User-Agent",
    "Request.Data.GEOIP_COUNTRY_CODE",
    "MachineName",
    "Version",
)


def error_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reports by error class and throwing method."""
    return errors.error_groups(read_staged_reports(spark, data_dir))


def error_group_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribute values overrepresented in each error group relative to all reports."""
    return errors.error_group_drivers(
        read_staged_reports(spark, data_dir), CANDIDATE_DRIVER_ATTRIBUTES
    )


def endpoint_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors per host, HTTP method and route."""
    return errors.endpoint_errors(read_staged_reports(spark, data_dir))


def message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize error messages into templates by masking their numbers."""
    return errors.message_templates(read_staged_reports(spark, data_dir))


def release_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the error groups in each release as new, ongoing or regressed."""
    return errors.release_comparison(read_staged_reports(spark, data_dir))


def machine_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a single machine produced most of the errors."""
    return errors.machine_hotspots(read_staged_reports(spark, data_dir))


def follow_on_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of error classes that tend to occur in sequence for the same user."""
    return errors.follow_on_errors(read_staged_reports(spark, data_dir))


def root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the innermost error of each report."""
    return errors.root_causes(read_staged_reports(spark, data_dir))


def explode_stack_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stack frame, with its report and its position in the stack."""
    return traces.explode_stack_frames(read_staged_reports(spark, data_dir))


def hot_stack_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source lines that appear in stack traces and how often each threw the error."""
    return stacks.hot_stack_frames(read_staged_reports(spark, data_dir))


def application_frame_blame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes by the nearest stack frame in application code."""
    return stacks.application_frame_blame(read_staged_reports(spark, data_dir))


def method_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank methods by their centrality in the call graph built from crash stack traces."""
    return stacks.method_rank(read_staged_reports(spark, data_dir))


def similar_error_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error groups with near-duplicate stack traces, as candidates for merging."""
    return stacks.similar_error_groups(read_staged_reports(spark, data_dir))


def cluster_crash_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each crash to one of 20 clusters based on its call path."""
    return families.cluster_crash_reports(read_staged_reports(spark, data_dir))


def predict_missing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, save it in the lake, and predict the table for each non-training report."""
    reports_df = read_staged_reports(spark, data_dir)
    is_training = (
        F.col("received_at") < TRAINING_CUTOFF
    ) & fields.table_name().isNotNull()
    rules_df = table_guess.train(reports_df.filter(is_training))
    saved_rules_df = Lake.scratch(spark).overwrite_table(
        GOLD, "table_guess_rules", rules_df
    )
    return table_guess.predict(reports_df.filter(~is_training), saved_rules_df)
