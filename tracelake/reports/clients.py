"""Error metrics by client IP address.

Functions that take ``traces`` count the rows of a trace table. Those that take ``reports`` read
full staged reports and deduplicate by ``report_id``, unless documented as counting rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions import fields, text
from tracelake.functions.columns import most_frequent, null_if_empty, quoted
from tracelake.operators.graphs import connected_components
from tracelake.operators.ordering import with_global_row_number
from tracelake.operators.timelines import compute_peak_rates
from tracelake.operators.traces import IP_COLUMN, deduplicate_reports
from tracelake.scratch import materialize, store

# Server variables that hold a request's location, from coarsest to finest.
_GEOIP_KEYS = {
    "country": "GEOIP_COUNTRY_CODE",
    "region": "GEOIP_REGION",
    "city": "GEOIP_CITY",
}


def ip_frequency(traces: DataFrame, column: str = IP_COLUMN) -> DataFrame:
    """Count rows per ``column`` value (including null) as ``IpCount``, most frequent first."""
    counts = traces.groupBy(quoted(column)).agg(F.count("*").alias("IpCount"))
    return _order_by_frequency_desc(counts, column)


def distinct_ips(traces: DataFrame) -> DataFrame:
    """Return the distinct IP addresses, including null."""
    return traces.select(IP_COLUMN).distinct()


def top_ips(traces: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the first ``top_n`` rows of :func:`ip_frequency`, with their ``rank_no``."""
    # The unpartitioned window is safe because it runs after the limit.
    rank = F.row_number().over(
        Window.orderBy(F.desc("IpCount"), F.asc_nulls_last(IP_COLUMN))
    )
    return ip_frequency(traces).limit(top_n).select(rank.alias("rank_no"), "*")


def ip_digest(reports: DataFrame) -> DataFrame:
    """Count rows like :func:`ip_frequency`, adding a sample message and the HTTP methods used."""
    digest = reports.groupBy(fields.ip().alias(IP_COLUMN)).agg(
        F.count("*").alias("IpCount"),
        F.min("Error.Message").alias("message"),
        F.sort_array(F.collect_set("Request.HttpMethod")).alias("methods"),
    )
    return _order_by_frequency_desc(digest, IP_COLUMN)


def _order_by_frequency_desc(counts: DataFrame, column: str) -> DataFrame:
    return counts.orderBy(F.desc("IpCount"), F.asc_nulls_last(quoted(column)))


def top_ips_per_account(reports: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each account's ``top_n`` IPs and their share of its reports that have an IP."""
    counts = materialize(
        deduplicate_reports(
            reports, account=fields.account(), ip=fields.client_ip_or_null()
        )
        .dropna()
        .groupBy("account", "ip")
        .agg(F.count("*").alias("report_count"))
    )
    # Filtering on the rank immediately lets each task shuffle only its top rows per account.
    rank = F.row_number().over(
        Window.partitionBy("account").orderBy(F.desc("report_count"), "ip")
    )
    top_ranked = counts.withColumn("rank_no", rank).filter(F.col("rank_no") <= top_n)
    totals = counts.groupBy("account").agg(F.sum("report_count").alias("total"))
    return top_ranked.join(totals, "account").select(
        "account",
        "rank_no",
        "ip",
        "report_count",
        (F.col("report_count") / F.col("total")).alias("report_share"),
    )


def ip_profiles(reports: DataFrame) -> DataFrame:
    """Return each IP's report count, distinct counts, first/last seen times and top error class."""
    dimensions = {
        "accounts": null_if_empty(fields.account()),
        "users": fields.user_id_or_null(),
        "user_agents": null_if_empty(fields.header("User-Agent")),
    }
    # Pre-aggregate so that both sides of the join below share a single scan of the stage.
    pre_aggregated = store(
        reports.withColumns(
            {"ip": fields.client_ip_or_null(), "error_class": fields.error_class()}
        )
        .withColumns(dimensions)
        .dropna(subset="ip")
        .groupBy("ip", "error_class", *dimensions)
        .agg(
            F.count_distinct("report_id").alias("reports"),
            F.min(fields.occurred_at()).alias("first_seen"),
            F.max(fields.occurred_at()).alias("last_seen"),
        )
    )
    activity_stats = pre_aggregated.groupBy("ip").agg(
        *(F.count_distinct(name).alias(name) for name in dimensions),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    error_stats = (
        pre_aggregated.groupBy("ip", "error_class")
        .agg(F.sum("reports").alias("reports"))
        .groupBy("ip")
        .agg(
            F.sum("reports").alias("report_count"),
            most_frequent(F.col("error_class"), F.col("reports")).alias(
                "top_error_class"
            ),
        )
    )
    return error_stats.join(activity_stats, "ip").select(
        "ip",
        "report_count",
        "accounts",
        "users",
        "user_agents",
        "first_seen",
        "last_seen",
        "top_error_class",
    )


def subnet_frequency(reports: DataFrame) -> DataFrame:
    """Count rows and IPs per /24 subnet. Values that are not plain IPv4 get a null subnet."""
    return (
        reports.groupBy(fields.ip().alias("ip"))
        .count()
        .groupBy(text.subnet(F.col("ip")).alias("subnet"))
        .agg(F.sum("count").alias("row_count"), F.count("ip").alias("ips"))
    )


def forwarded_client_ips(reports: DataFrame) -> DataFrame:
    """Count total and proxied rows per originating client IP, using ``X-Forwarded-For``."""
    client_ip = text.resolve_client_ip(fields.header("X-Forwarded-For"), fields.ip())
    return (
        reports.select(client_ip.alias("client_ip"), fields.ip().alias("peer"))
        .groupBy("client_ip")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~F.col("client_ip").eqNullSafe(F.col("peer"))).alias(
                "relayed_rows"
            ),
        )
    )


def ip_concentration(reports: DataFrame) -> DataFrame:
    """Rank all IP addresses by row count, with a running total and cumulative share.

    IPs with equal counts form a tier, within which the running total is derived from the rank.
    The unpartitioned window therefore covers only tiers, fewer than ``sqrt(2 n)`` for n rows.
    """
    counts = (
        reports.groupBy(fields.client_ip_or_null().alias("ip"))
        .agg(F.count("*").alias("row_count"))
        .dropna()
    )
    ranked = with_global_row_number(counts, [F.desc("row_count"), "ip"], "rank_no")
    cumulative_window = Window.orderBy(F.desc("row_count"))
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tiers = (
        ranked.groupBy("row_count")
        .agg(F.max("rank_no").alias("last_rank"), F.sum("row_count").alias("rows"))
        .select(
            "row_count",
            "last_rank",
            F.sum("rows").over(cumulative_window).alias("through_tier"),
            F.sum("rows").over(unbounded_window).alias("total"),
        )
    )
    running_count = F.col("through_tier") - (
        F.col("last_rank") - F.col("rank_no")
    ) * F.col("row_count")
    return ranked.join(F.broadcast(tiers), "row_count").select(
        "ip",
        "row_count",
        "rank_no",
        running_count.alias("running_count"),
        (running_count / F.col("total")).alias("running_share"),
    )


def ip_peak_rates(
    reports: DataFrame, period: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Return each IP's peak report count within one ``period`` and when it first occurred."""
    events = deduplicate_reports(
        reports, ip=fields.client_ip_or_null(), at=fields.occurred_at()
    ).dropna()
    return compute_peak_rates(events, "ip", "at", period).withColumnsRenamed(
        {"events": "report_count", "peak": "peak_reports"}
    )


def new_and_returning_ips(reports: DataFrame) -> DataFrame:
    """Count active, new and returning IPs per day, with the cumulative number of distinct IPs."""
    daily_ips = (
        reports.select(
            fields.client_ip_or_null().alias("ip"),
            fields.event_date().alias("event_date"),
        )
        .dropna()
        .distinct()
    )
    # In both windows, a partition has at most one row per calendar day.
    is_first = F.col("event_date") == F.min("event_date").over(Window.partitionBy("ip"))
    return (
        daily_ips.withColumn("is_first", is_first)
        .groupBy("event_date")
        .agg(F.count("*").alias("active_ips"), F.count_if("is_first").alias("new_ips"))
        .withColumn("returning_ips", F.col("active_ips") - F.col("new_ips"))
        .withColumn("known_ips", F.sum("new_ips").over(Window.orderBy("event_date")))
    )


def client_clusters(reports: DataFrame) -> DataFrame:
    """Cluster IP addresses into connected components linked by shared users."""
    ip_user_counts = store(
        deduplicate_reports(
            reports, ip=fields.client_ip_or_null(), user=fields.user_id_or_null()
        )
        .dropna(subset="ip")
        .groupBy("ip", "user")
        .count()
    )
    # The IP-user graph is bipartite, so a user with n IPs adds n edges rather than n squared.
    ip_node = F.concat(F.lit("ip "), "ip")
    edges = ip_user_counts.dropna().select(
        ip_node.alias("left"), F.concat(F.lit("user "), "user").alias("right")
    )
    members = store(
        ip_user_counts.groupBy("ip")
        .agg(F.sum("count").alias("reports"))
        .withColumn("node", ip_node)
        .join(connected_components(edges), "node", "left")
        .select("ip", "reports", F.coalesce("component", "node").alias("component"))
    )
    clusters = members.groupBy("component").agg(
        F.min("ip").alias("cluster_id"),
        F.count("*").alias("cluster_ips"),
        F.sum("reports").alias("cluster_reports"),
    )
    # Materializing both sides makes them plain shuffles, so Spark can apply its skew join
    # optimization to a very large cluster.
    return members.join(store(clusters), "component").drop("component", "reports")


def geo_rollup(reports: DataFrame) -> DataFrame:
    """Count reports and IPs by city (``geo_level`` 3), region (2), country (1) and overall (0)."""
    geo_columns = {
        name: F.col("Request.Data")[key] for name, key in _GEOIP_KEYS.items()
    }
    geo_reports = deduplicate_reports(
        reports, ip=fields.client_ip_or_null(), **geo_columns
    )
    ip_counts = geo_reports.groupBy(*geo_columns, "ip").count()
    # A zero-count row ensures the rollup emits a grand total even for empty input.
    zero_count_row = reports.sparkSession.range(1, numPartitions=1).toDF("count")
    return (
        ip_counts.unionByName(zero_count_row, allowMissingColumns=True)
        .rollup(*geo_columns)
        .agg(
            (len(geo_columns) - F.bit_count(F.grouping_id())).alias("geo_level"),
            F.sum("count").alias("report_count"),
            F.count_distinct("ip").alias("ips"),
        )
        .filter((F.col("report_count") > 0) | (F.col("geo_level") == 0))
        .select("geo_level", *geo_columns, "report_count", "ips")
    )
