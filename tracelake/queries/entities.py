"""Queries that harvest REST collections and maintain their tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.operators import traces
from tracelake.plans import entities, harvest, index_walk, sync
from tracelake.reports import entities as entity_reports
from tracelake.scratch import new_scratch_folder
from tracelake.session import run_concurrently
from tracelake.sources import bronze, catalog
from tracelake.sources.datasets import (
    COLLECTION_TABLES,
    read_harvested_files,
    read_table,
)
from tracelake.sources.documents import filter_valid_documents
from tracelake.sources.files import write_files
from tracelake.sources.history import COMMIT_SCHEMA
from tracelake.sources.lake import SILVER, Lake
from tracelake.sources.rest import Service, recorded_service
from tracelake.sources.stage import Stage

LATEST_HARVEST = 3

# Creature column types that consumers rely on, even when a column is all null in a harvest.
CREATURE_COLUMN_TYPES = {
    "id": "long",
    "name": "string",
    "moves": "array<struct<name:string,level:long>>",
}


def harvest_rest_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest the recorded service and return the outcome of each index entry."""
    result = harvest.harvest_rest_entities(
        Lake.scratch(spark), *_load_recorded_api(spark, data_dir)
    )
    return harvest.read_entries_with_ids(result)


def harvest_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest the recorded service into bronze tables and return their column completeness."""
    lake = Lake.scratch(spark)
    result = harvest.harvest_rest_entities(
        lake, *_load_recorded_api(spark, data_dir), resume=True
    )
    return _profile_column_completeness(
        spark, harvest.load_into_bronze(lake, result), "collection_name"
    )


def follow_index_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the recorded paginated index and return every entry with its page's outcome."""
    seeds_df, pages_df = (
        read_table(spark, data_dir, name) for name in ("api_starts", "api_pages")
    )
    stage = Stage(new_scratch_folder(spark, "index"))
    return index_walk.explode_index_entries(
        index_walk.crawl_index(seeds_df, recorded_service(pages_df), stage)
    )


def sync_bronze_with_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the latest harvest's tables with the recorded service; return the action per entity."""
    lake = Lake.scratch(spark)

    def load_latest_harvest(collection: str) -> None:
        files_df = read_harvested_files(spark, data_dir, collection)
        entities.load_harvest(
            lake, files_df.filter(F.col("harvest_no") == LATEST_HARVEST), collection
        )

    def read_numeric_fields(collection: str, table: str) -> DataFrame:
        column_types = dict.fromkeys(("id", "weight", "power"), "long")
        typed_df = entities.typed_keys(
            spark.table(table), column_types, F.lit(collection), entities.FILE_NAME
        )
        return typed_df.toDF(
            "entity_id", "weight", "power", "collection_name", "file_name"
        )

    run_concurrently(
        spark,
        *(partial(load_latest_harvest, collection) for collection in COLLECTION_TABLES),
    )
    seeds_df, pages_df, responses_df = (
        read_table(spark, data_dir, name)
        for name in ("api_starts", "api_pages", "api_responses")
    )
    result = sync.sync_bronze(
        lake,
        list(COLLECTION_TABLES),
        seeds_df,
        recorded_service(pages_df),
        recorded_service(responses_df),
    )
    synced_df = reduce(
        DataFrame.union, (read_numeric_fields(*item) for item in result.tables.items())
    )
    return result.actions.join(synced_df, ["collection_name", "file_name"], "left")


def write_entity_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each entity's latest valid document and return the manifest.

    Documents are saved as ``<collection>/<name>.json``.
    """
    latest_df = (
        filter_valid_documents(read_harvested_files(spark, data_dir))
        .groupBy(
            harvest.entity_file_path(
                F.col("collection_name"), F.col("file_name")
            ).alias("path")
        )
        .agg(F.max_by("content", "harvest_no").alias("content"))
    )
    return write_files(latest_df, new_scratch_folder(spark, "entities"))


def entity_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest creature files into a new bronze table and read it back by name."""
    files_df = _read_creature_files(spark, data_dir, LATEST_HARVEST)
    table_name = entities.load_entity_files(Lake.scratch(spark), files_df, "creatures")
    return entities.typed_keys(
        catalog.scan_table(spark, table_name), CREATURE_COLUMN_TYPES
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the name and nested moves of every creature document."""
    creatures_df = entities.entity_rows(
        filter_valid_documents(read_harvested_files(spark, data_dir, "creatures"))
    )
    return traces.project_columns(
        entities.typed_keys(creatures_df, CREATURE_COLUMN_TYPES), "name", "moves"
    )


def write_bronze_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the creature documents to a new bronze path and read them back."""
    path = new_scratch_folder(spark, "bronze")
    documents_df = filter_valid_documents(
        read_harvested_files(spark, data_dir, "creatures")
    )
    bronze.write_bronze_path(entities.entity_rows(documents_df), path)
    return entities.typed_keys(spark.read.parquet(path), CREATURE_COLUMN_TYPES)


def scan_bronze_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the move documents into a bronze table and read it back by qualified name."""
    files_df = read_harvested_files(spark, data_dir, "moves")
    moves_df = catalog.scan_table(
        spark, entities.load_harvest(Lake.scratch(spark), files_df, "moves")
    )
    return entities.typed_keys(
        moves_df, {"id": "long", "name": "string", "accuracy": "double"}
    )


def overwrite_evolving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite harvest 1 with harvest 2 in each schema mode and profile the resulting columns."""
    lake, tables = Lake.scratch(spark), {}
    for mode in bronze.SCHEMA_MODES:
        for harvest_no in (1, 2):
            files_df = _read_creature_files(spark, data_dir, harvest_no)
            tables[mode] = entities.load_harvest(
                lake, files_df, f"creatures_{mode}", mode
            )
    return _profile_column_completeness(spark, tables, "schema_mode")


def table_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each creature harvest into a bronze table in order and return the load history."""
    lake, table_name = Lake.scratch(spark), None
    for harvest_no in entities.harvest_numbers(
        read_harvested_files(spark, data_dir, "creatures")
    ):
        table_name = entities.load_harvest(
            lake, _read_creature_files(spark, data_dir, harvest_no), "creatures"
        )
    return (
        bronze.table_load_history(spark, table_name)
        if table_name
        else spark.createDataFrame([], COMMIT_SCHEMA)
    )


def upsert_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each harvest in order and return the current state of all entities."""
    files_df = read_harvested_files(spark, data_dir)
    current_entities = entities.CurrentEntities(Lake.scratch(spark))
    for harvest_no in entities.harvest_numbers(files_df):
        current_entities.merge_harvest(files_df, harvest_no)
    return current_entities.table.read()


def entity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additions, removals and changes in the latest harvest."""
    files_df = read_harvested_files(spark, data_dir)
    return entity_reports.entity_changes(files_df, LATEST_HARVEST - 1, LATEST_HARVEST)


def entity_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON keys added to or removed from each collection between harvests."""
    return entity_reports.entity_schema_drift(read_harvested_files(spark, data_dir))


def creature_move_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a silver table of the latest harvest's creature moves, joined to moves and types."""
    files_df = read_harvested_files(spark, data_dir).filter(
        F.col("harvest_no") == LATEST_HARVEST
    )
    moves_df = entity_reports.creature_moves(files_df)
    return Lake.scratch(spark).overwrite_table(SILVER, "creature_moves", moves_df)


def _load_recorded_api(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Service]:
    responses_df = read_table(spark, data_dir, "api_responses")
    return read_table(spark, data_dir, "api_index"), recorded_service(responses_df)


def _read_creature_files(
    spark: SparkSession, data_dir: str, harvest_no: int
) -> DataFrame:
    return read_harvested_files(spark, data_dir, "creatures").filter(
        F.col("harvest_no") == harvest_no
    )


def _profile_column_completeness(
    spark: SparkSession, tables: dict[str, str], label_column: str
) -> DataFrame:
    profile_dfs = [
        entities.key_fill(spark.table(table_name)).select(
            F.lit(label).alias(label_column), "*"
        )
        for label, table_name in tables.items()
    ]
    schema = (
        f"{label_column} string, column_name string, table_rows long, filled_rows long"
    )
    return (
        reduce(DataFrame.union, profile_dfs)
        if profile_dfs
        else spark.createDataFrame([], schema)
    )
