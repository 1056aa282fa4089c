"""Sync bronze tables with a REST service, given only the seed URLs of its index."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.plans.entities import load_harvest, source_files
from tracelake.plans.harvest import (
    HarvestResult,
    harvest_rest_entities,
    read_harvested_documents,
)
from tracelake.plans.index_walk import FOLLOWED, LAST, broken_walks, crawl_index
from tracelake.scratch import store
from tracelake.session import run_concurrently
from tracelake.sources.lake import BRONZE, STAGE, Lake, sanitize_table_name
from tracelake.sources.rest import Service
from tracelake.sources.stage import Stage


class SyncResult(NamedTuple):
    """The result of a sync.

    Attributes:
        actions: ``(collection_name, file_name, index_complete, action)``, where the action is
            ``inserted``, ``replaced``, ``removed`` or ``kept``.
        tables: The qualified name of each collection's table.
        broken_walks: The pages where an index crawl stopped early.
        harvest: The result of fetching the listed documents.
    """

    actions: DataFrame
    tables: dict[str, str]
    broken_walks: DataFrame
    harvest: HarvestResult


def sync_bronze(
    lake: Lake,
    collections: Sequence[str],
    seeds_df: DataFrame,
    index_service: Service,
    document_service: Service,
    resume: bool = False,
) -> SyncResult:
    """Crawl the index from ``seeds_df`` and merge the listed documents into the bronze tables.

    An entity that could not be fetched keeps its existing row. An entity that is no longer listed
    is deleted, but only if its collection has at least one crawl and all of its crawls reached the
    last page.
    """
    pages_df = crawl_index(
        seeds_df, index_service, Stage(lake.folder(STAGE, "api/index"))
    )
    all_pages_ok = F.bool_and(F.col("outcome").isin(FOLLOWED, LAST))
    complete_by_collection = dict(
        pages_df.groupBy("collection_name").agg(all_pages_ok).collect()
    )
    keyed_pages_df = pages_df.withColumn("page_id", F.struct("start_id", "page_no"))
    harvest = harvest_rest_entities(
        lake, keyed_pages_df, document_service, resume=resume
    )
    fetched_df = read_harvested_documents(harvest).withColumnRenamed("content", "new")
    file_name = F.concat("name", F.lit(".json")).alias("file_name")
    listed_df = harvest.entries.filter(F.col("outcome") != "bad_name").select(
        "collection_name", file_name, F.lit(True).alias("is_listed")
    )

    def merge_collection(collection: str) -> tuple[str, DataFrame]:
        table = sanitize_table_name(collection)
        is_complete = complete_by_collection.get(collection, False)
        existing_df = source_files(lake.spark, lake.table_name(BRONZE, table)).toDF(
            "file_name", "old"
        )
        updates_df, index_df = (
            df.filter(F.col("collection_name") == collection).drop("collection_name")
            for df in (fetched_df, listed_df.distinct())
        )
        action = (
            F.when(F.isnull("old"), "inserted")
            .when(F.isnotnull("new"), "replaced")
            .when(F.isnull("is_listed") & F.lit(is_complete), "removed")
            .otherwise("kept")
        )
        merged_df = store(
            existing_df.join(updates_df, "file_name", "full")
            .join(index_df, "file_name", "left")
            .select(
                F.lit(collection).alias("collection_name"),
                "file_name",
                F.lit(is_complete).alias("index_complete"),
                action.alias("action"),
                F.coalesce("new", "old").alias("content"),
            )
        )
        table_name = load_harvest(
            lake, merged_df.filter(F.col("action") != "removed"), table, "merge"
        )
        return table_name, merged_df.drop("content")

    table_names, action_dfs = zip(
        *run_concurrently(
            lake.spark, *(partial(merge_collection, c) for c in collections)
        )
    )
    tables = dict(zip(collections, table_names))
    return SyncResult(
        reduce(DataFrame.union, action_dfs), tables, broken_walks(pages_df), harvest
    )
