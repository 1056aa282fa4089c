"""Approximate aggregates from fixed-size, mergeable sketches, for when exact ones shuffle too much.

Distinct counts use theta sketches, which retain a set's smallest hashes. Unlike HyperLogLog,
the estimate depends only on the set, and not on duplicates, row order or partitioning.

Each task builds one sketch per key. Sketches are merged in two stages, first within salt buckets,
because a hot key would otherwise send the sketches of a million tasks to a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tracelake.functions import fields, paths

# 2^14 hashes: exact up to 16,384 values, then a standard error of 0.8%, in at most 128 KB.
_LG_NOMINAL_ENTRIES = 14
# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
_SALT_BUCKETS = 1024


def approx_distinct_ips(reports: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct IP and user counts per error class."""
    occurrences = reports.select(
        fields.error_class().alias("error_class"),
        fields.client_ip_or_null().alias("ip"),
        fields.user_id_or_null().alias("user"),
    )
    return (
        _group_by_with_salt(occurrences, "error_class")
        .agg(
            F.count("*").alias("rows"),
            _theta_sketch("ip").alias("ips"),
            _theta_sketch("user").alias("users"),
        )
        .groupBy("error_class")
        .agg(
            F.sum("rows").alias("row_count"),
            F.theta_sketch_estimate(_theta_union(F.col("ips"))).alias("approx_ips"),
            F.theta_sketch_estimate(_theta_union(F.col("users"))).alias("approx_users"),
        )
    )


def approx_heavy_ips(reports: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every IP with at least ``share`` of the non-null IP rows, and none with under half that.

    A frequent-items sketch with m counters has an error of at most 3.5 n / m. It is sized to keep
    the error below a quarter of ``share``, and the cutoff is midway between the two bounds.
    """
    num_counters = math.ceil(16 / share)
    num_candidates = math.ceil(2 / share)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("ip"), F.lit(num_counters)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    top_k = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(num_candidates)
    )
    return (
        _group_by_with_salt(
            reports.select(fields.client_ip_or_null().alias("ip")).dropna()
        )
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy(F.lit("all lanes"))
        .agg(top_k.alias("top"), F.sum("rows").alias("total_rows"))
        .select(F.inline("top").alias("ip", "approx_count"), "total_rows")
        .filter(F.col("approx_count") >= 0.75 * share * F.col("total_rows"))
    )


def daily_user_sketches(reports: DataFrame) -> DataFrame:
    """Return ``(event_date, users)``: one sketch of affected users per day, small enough to persist."""
    affected_users = reports.select(
        fields.event_date().alias("event_date"), fields.user_id_or_null().alias("user")
    )
    return (
        _group_by_with_salt(affected_users.dropna(), "event_date")
        .agg(_theta_sketch("user").alias("users"))
        .groupBy("event_date")
        .agg(_theta_union(F.col("users")).alias("users"))
    )


def approx_weekly_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct users from :func:`daily_user_sketches` alone.

    A day may have several sketches, so those for late-arriving reports can simply be appended.
    """

    def estimate_users(sketch: Column) -> Column:
        return F.theta_sketch_estimate(_theta_union(sketch))

    is_same_day = F.col("ahead") == 0
    return (
        sketches.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("event_date", F.col("ahead")).alias("event_date"))
        .agg(
            estimate_users(F.when(is_same_day, F.col("users"))).alias("day_users"),
            estimate_users(F.col("users")).alias("week_users"),
        )
        .filter(F.col("day_users") > 0)
    )


def approx_file_size_quantiles(listing: DataFrame) -> DataFrame:
    """Return the exact file count and approximate p50, p90 and p99 file sizes per zone."""
    object_key = F.col("object_key")
    percentiles = (50, 90, 99)
    size_quantiles = F.percentile_approx(
        "size_bytes", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        listing.filter(~paths.is_folder_marker(object_key))
        .groupBy(paths.folder_at_depth(object_key, 1).alias("zone"))
        .agg(
            F.count("*").alias("file_count"),
            *(
                size_quantiles[i].alias(f"p{p}_bytes")
                for i, p in enumerate(percentiles)
            ),
        )
    )


def _group_by_with_salt(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("lane", F.spark_partition_id() % _SALT_BUCKETS).groupBy(
        *keys, "lane"
    )


def _theta_sketch(column_name: str) -> Column:
    return F.theta_sketch_agg(column_name, _LG_NOMINAL_ENTRIES)


def _theta_union(sketches: Column) -> Column:
    return F.theta_union_agg(sketches, _LG_NOMINAL_ENTRIES)
