"""Stack trace analysis of staged crash reports, deduplicated by ``report_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions import fields
from tracelake.functions.columns import evaluate_once, sum_where
from tracelake.operators.graphs import page_rank
from tracelake.operators.similarity import find_similar_sets
from tracelake.operators.traces import count_reports, deduplicate_reports


def hot_stack_frames(reports: DataFrame) -> DataFrame:
    """Count each stack frame's occurrences, the reports containing it, and those where it threw."""
    frame_columns = {
        "file_name": fields.stack_frame_field("FileName"),
        "line_number": fields.stack_frame_field("LineNumber"),
        "method_name": fields.stack_frame_field("MethodName"),
    }
    # Counting first occurrences within each stack avoids shuffling every frame for a distinct count.
    is_first_occurrence = F.array_position("frames", F.col("frame")) == F.col("at") + 1
    weight = F.col("reports")
    return (
        count_reports(reports, **frame_columns)
        .select(weight, F.arrays_zip(*frame_columns).alias("frames"))
        .select(weight, "frames", F.posexplode("frames").alias("at", "frame"))
        .groupBy(*(F.col("frame")[name].alias(name) for name in frame_columns))
        .agg(
            F.sum(weight).alias("frame_count"),
            sum_where(is_first_occurrence, weight).alias("report_count"),
            sum_where(F.col("at") == 0, weight).alias("thrown_count"),
        )
    )


def application_frame_blame(
    reports: DataFrame, library_marker: str = "/vendor/"
) -> DataFrame:
    """Count reports by their first application frame, i.e. one without ``library_marker`` in its path."""
    stacks = reports.select(
        "report_id",
        fields.error_class().alias("error_class"),
        fields.stack_frame_field("FileName").alias("files"),
        fields.stack_frame_field("MethodName").alias("names"),
    )
    is_app_frame = F.transform("files", lambda file: ~file.contains(library_marker))
    depth = F.col("depth")
    return (
        deduplicate_reports(
            stacks.withColumn(
                "depth", evaluate_once(F.array_position(is_app_frame, True).cast("int"))
            ),
            file_name=F.get("files", depth - 1),
            method_name=F.get("names", depth - 1),
            error_class=F.col("error_class"),
            depth=F.when(depth > 0, depth),
        )
        .groupBy("file_name", "method_name")
        .agg(
            F.count("*").alias("report_count"),
            F.count_distinct("error_class").alias("error_classes"),
            F.avg(depth).alias("mean_depth"),
        )
    )


def method_rank(reports: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each method's PageRank in the call graph, with edges weighted by call frequency."""

    def get_method_name(index: Column) -> Column:
        qualified_name = fields.qualified_method_name(
            F.get("classes", index), F.get("names", index)
        )
        return F.when(index < F.size("names"), qualified_name)

    # The last frame has no caller, so its edge has a null source.
    call_edges = (
        count_reports(reports, **_stack_method_columns())
        .select("*", F.posexplode("names").alias("at", "name"))
        .groupBy(
            get_method_name(F.col("at") + 1).alias("source"),
            get_method_name(F.col("at")).alias("target"),
        )
        .agg(F.sum("reports").alias("weight"))
    )
    return page_rank(call_edges, damping).withColumnRenamed("node", "method_name")


def similar_error_groups(reports: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Return all pairs of error groups whose stack traces contain nearly the same set of methods."""
    group_methods = (
        reports.withColumns(
            {"set_id": fields.error_group_key(), **_stack_method_columns()}
        )
        .select(
            "set_id", F.inline(F.arrays_zip("classes", "names")).alias("owner", "name")
        )
        .select(
            "set_id",
            fields.qualified_method_name(F.col("owner"), F.col("name")).alias("item"),
        )
    )
    return find_similar_sets(group_methods, threshold).toDF(
        "group_a", "group_b", "similarity"
    )


def _stack_method_columns() -> dict[str, Column]:
    return {
        "classes": fields.stack_frame_field("ClassName"),
        "names": fields.stack_frame_field("MethodName"),
    }
