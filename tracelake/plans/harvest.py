"""REST API ingestion: index pages -> one JSON file per entity -> bronze tables."""

from __future__ import annotations

import logging
import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracelake.functions.columns import evaluate_once
from tracelake.functions.json_text import (
    is_json_object,
    parse_validated_json,
    single_line,
)
from tracelake.functions.paths import is_safe_file_name, storable_name
from tracelake.operators.ordering import with_global_row_number
from tracelake.plans.entities import entity_rows
from tracelake.scratch import store
from tracelake.session import run_concurrently
from tracelake.sources.bronze import overwrite_evolving_table
from tracelake.sources.files import (
    repartition_and_read_files,
    repartition_by_file_count,
    write_files,
)
from tracelake.sources.lake import BRONZE, RAW, STAGE, Lake, sanitize_table_name
from tracelake.sources.rest import Service, parse_index_entries
from tracelake.sources.stage import Stage
from tracelake.sources.storage import Folder, join

log = logging.getLogger(__name__)


class HarvestResult(NamedTuple):
    """The result of a harvest run.

    Attributes:
        folder: The raw zone folder, with one subfolder per collection.
        collections: Mapping of collection name to subfolder.
        entries: Each index entry with its ``outcome``: ``bad_name``, ``failed``, ``replaced`` by
            a later entry of the same name, or ``written`` as ``file_path``. ``path`` is the actual
            storage path, which differs only if the name is not valid on a file system.
        files: The manifest of the files written.
        unreadable_pages: The malformed index pages, which produced no entries.
    """

    folder: str
    collections: dict[str, str]
    entries: DataFrame
    files: DataFrame
    unreadable_pages: DataFrame


def harvest_rest_entities(
    lake: Lake,
    pages: DataFrame,
    service: Service,
    source_name: str = "api",
    resume: bool = False,
    urls_per_commit: int = 200_000,
) -> HarvestResult:
    """Fetch each document listed in the index ``pages`` and save it as ``<collection>/<name>.json``.

    Failures are recorded under ``source_name`` in the stage zone and do not abort the harvest.
    Documents are staged incrementally, so with ``resume`` only the missing ones are fetched.
    """
    spark = lake.spark
    folder = lake.folder(RAW, source_name)

    def write_to_stage(dataset_name: str, df: DataFrame) -> DataFrame:
        location = lake.folder(STAGE, f"{source_name}/{dataset_name}")
        df.write.parquet(location, mode="overwrite")
        return spark.read.schema(df.schema).parquet(location)

    parsed_entries = parse_index_entries(F.col("body"))
    pages = store(
        pages.select("page_id", "collection_name", parsed_entries.alias("results"))
    )
    entries = pages.select("*", F.posexplode("results").alias("at", "entry")).select(
        "page_id", (F.col("at") + 1).alias("entry_no"), "collection_name", "entry.*"
    )
    documents = _fetch_missing(
        entries.filter(is_safe_file_name(F.col("name")))
        .select("url")
        .dropna()
        .distinct(),
        service,
        Stage(lake.folder(STAGE, f"{source_name}/documents")),
        resume,
        urls_per_commit,
    )
    observation = Observation()
    entries = _with_outcomes(entries, documents.select("url"))
    entries = write_to_stage(
        "entries", entries.observe(observation, F.count("path").alias("files"))
    )

    subfolders = pages.select(
        "collection_name", storable_name(F.col("collection_name"))
    )
    collections = dict(subfolders.distinct().collect())
    for subfolder in collections.values():
        Folder(join(folder, subfolder)).create()
    latest_documents = entries.dropna(subset="path").join(documents, "url")
    manifest = write_files(
        repartition_by_file_count(latest_documents, observation.get["files"]), folder
    )
    malformed_pages = write_to_stage(
        "unreadable_pages", pages.filter(F.isnull("results")).drop("results")
    )
    return HarvestResult(folder, collections, entries, manifest, malformed_pages)


def _fetch_missing(
    urls: DataFrame, service: Service, stage: Stage, resume: bool, urls_per_commit: int
) -> DataFrame:
    """Stage ``(url, content)`` for each URL that yields one JSON object; return all staged rows."""
    spark = urls.sparkSession
    schema = StructType.fromDDL("url string, content string")
    if resume and stage.exists():
        urls = urls.join(stage.read(spark, schema), "url", "left_anti")
    else:
        stage.start_over(spark, schema)
    # Partition the stored URLs by commit, so that each batch reads only its own.
    numbered_df = with_global_row_number(urls, [F.xxhash64("url"), "url"], "url_no")
    observation = Observation()
    numbered_df = numbered_df.withColumn(
        "commit", F.floor((F.col("url_no") - 1) / urls_per_commit)
    )
    urls = store(numbered_df.observe(observation, F.count("*").alias("urls")), "commit")
    metrics = observation.get
    num_commits = math.ceil(metrics["urls"] / urls_per_commit)
    body = F.col("body")
    content = F.when(
        (F.col("status_code") == 200) & is_json_object(body), single_line(body)
    )
    for commit in range(num_commits):
        responses = service(urls.filter(F.col("commit") == commit).select("url"))
        stage.append(
            responses.select("url", evaluate_once(content).alias("content")).dropna()
        )
        log.info(
            "fetched part %d of %d of %d URLs", commit + 1, num_commits, metrics["urls"]
        )
    return stage.read(spark, schema)


def _with_outcomes(entries: DataFrame, fetched_urls: DataFrame) -> DataFrame:
    entity_keys = ["collection_name", "name"]
    position = F.struct("page_id", "entry_no")
    has_safe_name = is_safe_file_name(F.col("name"))
    entries = entries.join(
        fetched_urls.withColumn("fetched", F.lit(True)), "url", "left"
    )
    latest_positions = store(
        entries.filter("fetched")
        .groupBy(*entity_keys)
        .agg(F.max(position).alias("winner"))
    )
    outcome = (
        F.when(~has_safe_name, "bad_name")
        .when(F.isnull("fetched"), "failed")
        .when(position == F.col("winner"), "written")
        .otherwise("replaced")
    )
    path_parts = (F.col("collection_name"), F.concat("name", F.lit(".json")))
    return entries.join(latest_positions, entity_keys, "left").select(
        "page_id",
        "entry_no",
        *entity_keys,
        "url",
        outcome.alias("outcome"),
        F.when(outcome == "written", F.concat_ws("/", *path_parts)).alias("file_path"),
        F.when(outcome == "written", entity_file_path(*path_parts)).alias("path"),
    )


def entity_file_path(collection: Column, file_name: Column) -> Column:
    """Build an entity's file path, sanitizing both names so it stays in the collection's folder."""
    return F.concat_ws("/", storable_name(collection), storable_name(file_name))


def read_entries_with_ids(harvest: HarvestResult) -> DataFrame:
    """Return the harvest's entries with the ``entity_id`` read back from each written file."""
    files = repartition_and_read_files(
        harvest.files.select("path", "size_bytes"), harvest.folder
    )
    ids = files.select(
        "path",
        parse_validated_json(F.col("content"), "id long")["id"].alias("entity_id"),
    )
    written_df, unwritten_df = (
        harvest.entries.filter(predicate("path"))
        for predicate in (F.isnotnull, F.isnull)
    )
    return (
        written_df.join(ids, "path")
        .unionByName(unwritten_df, allowMissingColumns=True)
        .drop("path")
    )


def read_harvested_documents(harvest: HarvestResult) -> DataFrame:
    """Return ``(collection_name, file_name, content)`` per written file, reading each only once."""
    files = repartition_and_read_files(
        harvest.files.select("path", "size_bytes"), harvest.folder
    )
    file_name = F.concat("name", F.lit(".json")).alias("file_name")
    joined_df = files.join(harvest.entries, "path")
    return store(joined_df.select("collection_name", file_name, "content"))


def load_into_bronze(lake: Lake, harvest: HarvestResult) -> dict[str, str]:
    """Overwrite each collection's bronze table with its files, and return the table names.

    A collection with no files keeps its existing table, so an outage does not truncate it. To
    preserve rows that a partial harvest missed, use :func:`tracelake.plans.sync.sync_bronze`.
    """
    files = read_harvested_documents(harvest)

    def load_collection(collection: str) -> tuple[str, str]:
        table = sanitize_table_name(collection)
        entities_df = entity_rows(files.filter(F.col("collection_name") == collection))
        overwrite_evolving_table(
            entities_df, lake.table_name(BRONZE, table), lake.folder(BRONZE, table)
        )
        return collection, lake.table_name(BRONZE, table)

    collections = files.select("collection_name").distinct().collect()
    return dict(
        run_concurrently(
            lake.spark,
            *(partial(load_collection, collection) for collection, in collections),
        )
    )
