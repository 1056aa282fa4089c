"""Readers for the tables in a data directory, each stored as ``<data_dir>/<name>.parquet``.

The built-in queries take a data directory and read their input tables from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake import schemas

TABLE_SCHEMAS = {
    "crash_reports": schemas.STAGED_REPORT_SCHEMA,
    "report_files": schemas.FILE_SET_SCHEMA,
    "bucket_objects": schemas.STORE_LISTING_SCHEMA,
    "api_index": schemas.INDEX_PAGE_SCHEMA,
    "api_starts": schemas.INDEX_START_SCHEMA,
    "api_pages": schemas.RESPONSE_SCHEMA,
    "api_responses": schemas.RESPONSE_SCHEMA,
    "creature_files": schemas.HARVESTED_FILE_SCHEMA,
    "move_files": schemas.HARVESTED_FILE_SCHEMA,
    "type_files": schemas.HARVESTED_FILE_SCHEMA,
}

# Maps each REST collection to the table that holds its harvested files.
COLLECTION_TABLES = {
    "creatures": "creature_files",
    "moves": "move_files",
    "types": "type_files",
}


def table_location(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    schema = TABLE_SCHEMAS[table_name]
    return (
        spark.read.schema(schema)
        .parquet(table_location(data_dir, table_name))
        .select(*schema.names)
    )


def read_staged_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full crash reports from previous loads, including duplicates caused by restarts."""
    return read_table(spark, data_dir, "crash_reports")


def export_location(data_dir: str) -> str:
    """Return the path of the packed export of crash reports that have not been loaded yet."""
    return table_location(data_dir, "report_files")


def read_store_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the object store inventory."""
    return read_table(spark, data_dir, "bucket_objects")


def read_harvested_files(
    spark: SparkSession, data_dir: str, *collections: str
) -> DataFrame:
    """Union the harvested files of ``collections`` (all by default), adding ``collection_name``."""
    dfs = (
        read_table(spark, data_dir, COLLECTION_TABLES[name]).withColumn(
            "collection_name", F.lit(name)
        )
        for name in collections or COLLECTION_TABLES
    )
    return reduce(DataFrame.unionByName, dfs)
