"""Queries on client IP addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake.models import unusual
from tracelake.operators.traces import project_attribute
from tracelake.reports import clients
from tracelake.sources.datasets import read_staged_reports


def distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IP addresses in the staged reports."""
    return clients.distinct_ips(project_attribute(read_staged_reports(spark, data_dir)))


def top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 IP addresses by staged row count."""
    return clients.top_ips(project_attribute(read_staged_reports(spark, data_dir)))


def top_ips_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top five IP addresses by error count."""
    return clients.top_ips_per_account(read_staged_reports(spark, data_dir))


def ip_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each IP address to distinguish gateways and crawlers from individual visitors."""
    return clients.ip_profiles(read_staged_reports(spark, data_dir))


def subnet_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per /24 subnet to detect sources spread across neighbouring IP addresses."""
    return clients.subnet_frequency(read_staged_reports(spark, data_dir))


def forwarded_client_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per originating client IP address behind gateways and proxies."""
    return clients.forwarded_client_ips(read_staged_reports(spark, data_dir))


def ip_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all IP addresses with their cumulative share of errors."""
    return clients.ip_concentration(read_staged_reports(spark, data_dir))


def ip_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP address's peak 60-second window, to help choose a rate limit."""
    return clients.ip_peak_rates(read_staged_reports(spark, data_dir))


def new_and_returning_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily breakdown of new versus returning IP addresses that produce errors."""
    return clients.new_and_returning_ips(read_staged_reports(spark, data_dir))


def client_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster IP addresses linked by shared users, so that a roaming client is counted once."""
    return clients.client_clusters(read_staged_reports(spark, data_dir))


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports and IP addresses by country, region and city, with subtotals."""
    return clients.geo_rollup(read_staged_reports(spark, data_dir))


def unusual_ip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly scores for each IP address's timing, routes, user agents and errors."""
    return unusual.unusual_ip_scores(read_staged_reports(spark, data_dir))
