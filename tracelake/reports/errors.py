"""Error metrics by group, endpoint, release and machine, deduplicated by ``report_id``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions import fields, text
from tracelake.functions.columns import most_frequent, null_if_empty
from tracelake.functions.times import to_micros, micros_between, floor_to_interval
from tracelake.operators.json_trees import with_innermost_object
from tracelake.operators.ordering import pair_consecutive_rows, with_global_row_number
from tracelake.operators.traces import deduplicate_reports
from tracelake.scratch import store, store_measured


def error_groups(reports: DataFrame) -> DataFrame:
    """Return each error group's counts, first/last seen times and earliest report."""
    # Pre-aggregate by user and account so the distinct counts have fewer rows to expand.
    identity_columns = (
        fields.user_id_or_null().alias("user"),
        null_if_empty(fields.account()).alias("account"),
    )
    example = F.min("example")
    return (
        reports.groupBy(
            fields.error_group_key().alias("error_group"), *identity_columns
        )
        .agg(
            F.count_distinct("report_id").alias("reports"),
            F.min(fields.occurred_at()).alias("first_seen"),
            F.max(fields.occurred_at()).alias("last_seen"),
            F.min(F.struct("report_id", "Error.Message")).alias("example"),
        )
        .groupBy("error_group")
        .agg(
            F.sum("reports").alias("report_count"),
            F.count_distinct("user").alias("users"),
            F.count_distinct("account").alias("accounts"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            example["report_id"].alias("example_report_id"),
            example["Message"].alias("example_message"),
        )
    )


def error_group_drivers(reports: DataFrame, field_paths: Sequence[str]) -> DataFrame:
    """Return each error group's most frequent value at each dotted field path, with its ``lift``.

    Lift is the value's share within the group divided by its share across all reports, so a high
    lift points to the IP address, machine or release driving the group.
    """
    field_paths = list(dict.fromkeys(field_paths))
    values = F.array(
        F.lit("any"),
        *(null_if_empty(F.col(path).cast("string")) for path in field_paths),
    )
    # Every report is also counted under path_no 0, so the same pass yields the group sizes.
    is_total = F.col("path_no") == 0
    count = F.col("count")
    counts, metrics = store_measured(
        deduplicate_reports(
            reports, error_group=fields.error_group_key(), values=values
        )
        .select("error_group", F.posexplode("values").alias("path_no", "value"))
        .dropna()
        .groupBy("error_group", "path_no", "value")
        .count(),
        reports=F.sum(F.when(is_total, count)),
    )
    group_sizes = counts.filter(is_total).select(
        "error_group", count.alias("group_reports")
    )
    top_values = (
        counts.filter(~is_total)
        .groupBy("error_group", "path_no")
        .agg(
            most_frequent(F.col("value"), count).alias("value"),
            F.max(count).alias("value_reports"),
        )
    )
    overall_shares = store(
        counts.groupBy("path_no", "value").agg(
            (F.sum(count) / F.lit(metrics["reports"])).alias("overall_share")
        )
    )
    return (
        top_values.join(group_sizes, "error_group")
        .join(overall_shares, ["path_no", "value"])
        .select(
            "error_group",
            F.lit(field_paths)
            .cast("array<string>")[F.col("path_no") - 1]
            .alias("field_path"),
            F.col("value").alias("top_value"),
            "value_reports",
            "group_reports",
            "overall_share",
            (
                F.col("value_reports") / F.col("group_reports") / F.col("overall_share")
            ).alias("lift"),
        )
    )


def endpoint_errors(reports: DataFrame) -> DataFrame:
    """Count reports and distinct IP addresses per host, HTTP method and route."""
    endpoint_columns = {
        "host_name": F.lower("Request.HostName"),
        "http_method": F.upper("Request.HttpMethod"),
        "route": text.route(F.col("Request.Url")),
    }
    return (
        deduplicate_reports(reports, ip=fields.client_ip_or_null(), **endpoint_columns)
        .groupBy(*endpoint_columns)
        .agg(F.count("*").alias("report_count"), F.count_distinct("ip").alias("ips"))
    )


def message_templates(reports: DataFrame) -> DataFrame:
    """Count reports and distinct messages per error class and message template."""
    return (
        deduplicate_reports(
            reports, error_class=fields.error_class(), message=F.col("Error.Message")
        )
        .dropna(subset="message")
        .groupBy("error_class", "message")
        .agg(F.count("*").alias("reports"), F.min("report_id").alias("report_id"))
        .groupBy(
            "error_class", text.message_template(F.col("message")).alias("template")
        )
        .agg(
            F.sum("reports").alias("report_count"),
            F.count("*").alias("variants"),
            F.min("report_id").alias("example_report_id"),
        )
    )


def release_comparison(reports: DataFrame) -> DataFrame:
    """Classify each error group per release as ``new``, ``ongoing`` or ``returned`` (regressed)."""
    counts = store(
        deduplicate_reports(
            reports, version=F.col("Version"), error_group=fields.error_group_key()
        )
        .groupBy("version", "error_group")
        .agg(F.count("*").alias("report_count"))
    )
    versions = counts.select(
        "version", text.release_order(F.col("version")).alias("order")
    )
    releases = with_global_row_number(
        versions.dropna().distinct(), ["order"], "release_no"
    )

    # Each window partition has at most one row per release.
    release_window = Window.partitionBy("error_group").orderBy("release_no")
    previous_release_no = F.lag("release_no").over(release_window)
    previous_count = F.lag("report_count").over(release_window)
    is_ongoing = previous_release_no == F.col("release_no") - 1
    return counts.join(releases, "version").select(
        "version",
        "error_group",
        "report_count",
        F.when(is_ongoing, previous_count).otherwise(0).alias("previous_count"),
        F.when(previous_release_no.isNull(), "new")
        .when(is_ongoing, "ongoing")
        .otherwise("returned")
        .alias("status"),
    )


def machine_hotspots(reports: DataFrame, min_reports: int = 5) -> DataFrame:
    """Find the UTC hours in which one machine produced more than half of all reports."""
    hour_start = floor_to_interval(fields.occurred_at(), timedelta(hours=1))
    machine_stats = F.struct("report_count", "machine_name", "ips")
    report_count = F.col("report_count")
    return (
        deduplicate_reports(
            reports,
            hour_start=hour_start,
            machine_name=F.col("MachineName"),
            ip=fields.client_ip_or_null(),
        )
        .dropna(subset="hour_start")
        .groupBy("hour_start", "machine_name")
        .agg(F.count("*").alias("report_count"), F.count_distinct("ip").alias("ips"))
        .groupBy("hour_start")
        .agg(
            F.sum(report_count).alias("hour_reports"), F.max(machine_stats).alias("top")
        )
        .select(
            "hour_start",
            "top.machine_name",
            "top.report_count",
            "hour_reports",
            "top.ips",
        )
        .filter(F.col("machine_name").isNotNull())
        .filter(
            (report_count >= min_reports) & (2 * report_count > F.col("hour_reports"))
        )
    )


def follow_on_errors(
    reports: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Count error class transitions between a user's consecutive errors within ``max_gap``."""
    events = deduplicate_reports(
        reports,
        user=fields.user_id_or_null(),
        at=fields.occurred_at(),
        error_class=fields.error_class(),
    ).dropna()
    # Each window partition has at most one row per error class.
    first_class_total = F.sum("pair_count").over(Window.partitionBy("first_class"))
    return (
        pair_consecutive_rows(events, "user", ["at", "report_id"])
        .filter(
            micros_between(F.col("earlier.at"), F.col("later.at")) <= to_micros(max_gap)
        )
        .groupBy(
            F.col("earlier.error_class").alias("first_class"),
            F.col("later.error_class").alias("next_class"),
        )
        .agg(
            F.count("*").alias("pair_count"),
            F.count_distinct("later.user").alias("users"),
        )
        .withColumn("pair_share", F.col("pair_count") / first_class_total)
    )


def root_causes(reports: DataFrame) -> DataFrame:
    """Return each report's innermost error and its nesting depth in the exception chain."""
    errors = reports.filter(F.isnotnull("Error")).select(
        "report_id", "Error.ClassName", "Error.Message", "Error.InnerError"
    )
    inner_error = F.col("InnerError")

    def get_root_cause_field(field_name: str) -> Column:
        return F.when(inner_error.isNull(), F.col(field_name)).otherwise(
            inner_error[field_name]
        )

    return with_innermost_object(
        errors.distinct(), "InnerError", "ClassName", "Message"
    ).select(
        "report_id",
        F.coalesce(inner_error["depth"], F.lit(0)).alias("chain_depth"),
        F.col("ClassName").alias("outer_class"),
        get_root_cause_field("ClassName").alias("root_class"),
        get_root_cause_field("Message").alias("root_message"),
    )
