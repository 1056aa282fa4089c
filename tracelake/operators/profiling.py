"""Completeness profiling for columns and map keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.columns import null_if_empty, quoted, sum_where


def field_completeness(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Compute ``row_count``, ``null_rows``, ``empty_rows`` and ``distinct_values`` per dotted path.

    All paths are profiled in a single scan. Rows are pre-aggregated by value, so a path's values
    are distributed across the cluster and a very common value is shuffled only once per task.
    """

    def unpivot(
        source_df: DataFrame, get_value: Callable[[str], Column], weight: int
    ) -> DataFrame:
        entries = (
            F.struct(
                F.lit(path).alias("field_path"),
                get_value(path).cast("string").alias("value"),
            )
            for path in dict.fromkeys(paths)
        )
        return source_df.select(
            F.inline(F.array(*entries)), F.lit(weight).alias("rows")
        )

    # Zero-weight placeholder rows ensure that every path reports zero counts for an empty input.
    placeholders = unpivot(
        df.sparkSession.range(1, numPartitions=1), lambda _: F.lit(None), 0
    )
    return (
        unpivot(df, F.col, 1)
        .unionByName(placeholders)
        .groupBy("field_path", "value")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("field_path")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_where(F.isnull("value"), F.col("rows")).alias("null_rows"),
            sum_where(F.col("value") == "", F.col("rows")).alias("empty_rows"),
            F.count("value").alias("distinct_values"),
        )
    )


def map_key_profile(df: DataFrame, map_cols: Sequence[str]) -> DataFrame:
    """Compute ``row_count``, ``blank_rows`` (null or empty) and ``distinct_values`` per map key."""
    named_maps = (
        F.struct(F.lit(name).alias("map_name"), F.col(name).alias("entries"))
        for name in map_cols
    )
    return (
        df.select(F.inline(F.array(*named_maps)))
        .select("map_name", F.explode("entries").alias("map_key", "value"))
        .groupBy("map_name", "map_key", "value")
        .agg(F.count("*").alias("rows"))
        .groupBy("map_name", "map_key")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_where(null_if_empty(F.col("value")).isNull(), F.col("rows")).alias(
                "blank_rows"
            ),
            F.count("value").alias("distinct_values"),
        )
    )


def column_completeness(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``table_rows`` and ``filled_rows`` (non-null count) per column."""
    non_null_counts = (
        F.struct(
            F.lit(field.metadata.get("key", field.name)), F.count(quoted(field.name))
        )
        for field in df.schema
    )
    column_stats = F.array(*non_null_counts).cast(
        "array<struct<column_name:string,filled_rows:bigint>>"
    )
    return (
        df.agg(F.count("*").alias("table_rows"), column_stats.alias("columns"))
        .select("table_rows", F.inline("columns"))
        .select("column_name", "table_rows", "filled_rows")
    )
