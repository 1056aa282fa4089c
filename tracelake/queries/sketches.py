"""Approximate queries based on fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake.reports import sketches
from tracelake.sources.datasets import read_staged_reports, read_store_listing
from tracelake.sources.lake import GOLD, Lake


def approx_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct IP addresses and users per error class."""
    return sketches.approx_distinct_ips(read_staged_reports(spark, data_dir))


def approx_heavy_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: IP addresses that account for a large share of all errors."""
    return sketches.approx_heavy_ips(read_staged_reports(spark, data_dir))


def approx_weekly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate affected users per day and week from a persisted table of daily sketches."""
    daily_sketches = sketches.daily_user_sketches(read_staged_reports(spark, data_dir))
    persisted_sketches = Lake.scratch(spark).overwrite_table(
        GOLD, "daily_users", daily_sketches
    )
    return sketches.approx_weekly_users(persisted_sketches)


def approx_file_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate file size quantiles for each zone of the object store."""
    return sketches.approx_file_size_quantiles(read_store_listing(spark, data_dir))
