"""Crawl a paginated REST index by following its ``next`` links."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracelake.functions.columns import evaluate_once, null_if_empty
from tracelake.functions.json_text import parse_object
from tracelake.sources.rest import Service, parse_index_entries
from tracelake.sources.stage import Stage

FOLLOWED = "followed"
LAST = "last"
LOOP = "loop"
FAILED = "failed"

_PAGE_SCHEMA = (
    "start_id long, collection_name string, page_no int, page_url string, outcome string, "
    "body string"
)


def crawl_index(seeds_df: DataFrame, service: Service, stage: Stage) -> DataFrame:
    """Crawl from each ``(start_id, collection_name, url)`` seed; stage and return the visited pages.

    A page's outcome is ``failed`` unless its body is a single JSON object with a list of results.
    Otherwise it is ``last`` if there is no next link, ``loop`` if the same crawl already visited
    the link's URL, and ``followed`` in all other cases. All crawls advance together, one Spark job
    per iteration, and each iteration reads only the output of the previous one.
    """
    spark = seeds_df.sparkSession
    schema = StructType.fromDDL(_PAGE_SCHEMA)
    stage.start_over(spark, schema)
    body = F.col("body")
    link = F.col("link")
    visited_hashes = F.col("trail")
    next_url = null_if_empty(
        F.when(F.schema_of_variant(link) == "STRING", link.cast("string"))
    )
    outcome = (
        F.when(parse_index_entries(body).isNull(), FAILED)
        .when(next_url.isNull(), LAST)
        .when(F.array_contains(visited_hashes, F.xxhash64(next_url)), LOOP)
        .otherwise(FOLLOWED)
    )
    should_follow = F.col("outcome") == FOLLOWED

    frontier_df = seeds_df.select(
        "start_id", "collection_name", "url", F.array().alias("trail")
    )
    for page_no in itertools.count(1):
        responses_df = service(frontier_df.select("url").dropna().distinct())
        pages_df = (
            frontier_df.join(
                responses_df.filter(F.col("status_code") == 200), "url", "left"
            )
            .withColumn(
                "link", evaluate_once(parse_object(body, "next variant")["next"])
            )
            .withColumn("trail", F.concat(visited_hashes, F.array(F.xxhash64("url"))))
            .withColumns(
                {
                    "page_no": F.lit(page_no),
                    "page_url": F.col("url"),
                    "outcome": outcome,
                }
            )
            .select(*schema.names, next_url.alias("url"), visited_hashes)
        )
        observation = Observation()
        batch = stage.append(
            pages_df.observe(observation, F.count_if(should_follow).alias("walks"))
        )
        if not observation.get["walks"]:
            return stage.read(spark, schema)
        frontier_df = (
            batch.read(spark, pages_df.schema)
            .filter(should_follow)
            .select(*frontier_df.columns)
        )


def explode_index_entries(pages_df: DataFrame) -> DataFrame:
    """Return one row per page entry, numbered from 1. A page with no entries yields entry 0."""
    exploded_entries = F.posexplode_outer(parse_index_entries(F.col("body"))).alias(
        "at", "entry"
    )
    entry_no = F.coalesce(F.col("at") + 1, F.lit(0)).alias("entry_no")
    return pages_df.select("*", exploded_entries).select(
        *pages_df.drop("body").columns, entry_no, "entry.*"
    )


def broken_walks(pages_df: DataFrame) -> DataFrame:
    """Return the pages where a crawl stopped early because of a failure or a link cycle."""
    return pages_df.filter(F.col("outcome").isin(FAILED, LOOP)).drop("body")
