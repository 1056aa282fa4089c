"""Helpers for reading, inspecting, listing and querying catalog tables by name."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.columns import quoted

# The current database is session state, and several threads may share a session.
_CURRENT_DATABASE_LOCK = threading.Lock()


def scan_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Read a catalog table by name."""
    return spark.table(table_name)


def table_row_count(spark: SparkSession, table_name: str) -> DataFrame:
    """Return a single-row DataFrame with the table's ``row_count``."""
    return spark.table(table_name).agg(F.count("*").alias("row_count"))


def preview_table(
    spark: SparkSession,
    table_name: str,
    num_rows: int = 10,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return up to ``num_rows`` rows. ``order_by`` makes them deterministic but requires a full scan."""
    df = spark.table(table_name)
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)


def table_details(spark: SparkSession, table_name: str) -> dict[str, str]:
    """Return a table's catalog metadata, such as its ``Type`` and ``Location``."""
    rows = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": table_name}
    ).collect()
    return {row.col_name: row.data_type for row in rows}


def catalog_inventory(
    spark: SparkSession, databases: Sequence[str] | None = None
) -> DataFrame:
    """Return the cache status and row count of each table in ``databases`` (all by default).

    Temporary views are excluded. All tables are counted in parallel in a single query.
    """
    if databases is None:
        databases = [database.name for database in spark.catalog.listDatabases()]
    count_dfs = []
    for database in databases:
        for table in spark.sql(f"SHOW TABLES IN {quoted(database)}").collect():
            if not table.isTemporary:
                qualified_name = f"{quoted(database)}.{quoted(table.tableName)}"
                count_dfs.append(
                    table_row_count(spark, qualified_name).select(
                        F.lit(database).alias("database_name"),
                        F.lit(table.tableName).alias("table_name"),
                        F.lit(spark.catalog.isCached(qualified_name)).alias(
                            "is_cached"
                        ),
                        "row_count",
                    )
                )
    if not count_dfs:
        return spark.createDataFrame(
            [],
            "database_name string, table_name string, is_cached boolean, row_count long",
        )
    return reduce(DataFrame.unionByName, count_dfs)


def run_sql(
    spark: SparkSession, statement: str, database: str | None = None
) -> DataFrame:
    """Run a Spark SQL statement, resolving unqualified table names against ``database``."""
    with _CURRENT_DATABASE_LOCK:
        previous_database = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(database or previous_database)
        try:
            return spark.sql(statement)
        finally:
            spark.catalog.setCurrentDatabase(previous_database)
