"""Tests for REST harvesting and entity tables, using a mock service with synthetic documents and failures."""

import hashlib
import json
from collections import Counter

import pytest

from tests.builders import collect_unordered, read_folder_files, collect_ordered, table
from tracelake import schemas
from tracelake.plans import harvest, index_walk
from tracelake.queries.entities import write_entity_documents
from tracelake.sources import rest
from tracelake.sources.datasets import COLLECTION_TABLES
from tracelake.sources.lake import RAW
from tracelake.sources.stage import Stage

FILES_SCHEMA = (
    "collection_name string, file_name string, harvest_no int, content string"
)


def index(spark, *pages):
    def build_body(entries):
        if isinstance(entries, str):
            return entries
        return json.dumps(
            {"results": [e and {"name": e[0], "url": e[1]} for e in entries]}
        )

    rows = [
        (page_id, name, build_body(entries))
        for page_id, (name, entries) in enumerate(pages, start=1)
    ]
    return table(spark, rows, schemas.INDEX_PAGE_SCHEMA)


def make_recorded_service(spark, *responses):
    return rest.recorded_service(table(spark, responses, schemas.RESPONSE_SCHEMA))


def test_harvest_writes_latest_valid_document_per_name_and_records_all_outcomes(
    spark, lake
):
    pages_df = index(
        spark,
        (
            "moves",
            [("a", "u1"), ("../out", "u1"), None, ("gone", "u404"), ("cut", "ucut")],
        ),
        ("moves", [("a", "u2"), ("a", "unlisted"), ("_b", "u1")]),
        ("types", '{"results": [{"name": "x", "url": "u1"}'),
    )
    service = make_recorded_service(
        spark,
        ("u1", 200, '{"id": 1}'),
        ("u2", 200, '{\n  "id": 9007199254740993,\n  "x": 1.50\n}'),
        ("u404", 404, "{}"),
        ("ucut", 200, '{"id": '),
    )
    result = harvest.harvest_rest_entities(lake, pages_df, service)
    entries_df = harvest.read_entries_with_ids(result).orderBy("page_id", "entry_no")
    assert collect_ordered(entries_df.select("outcome", "entity_id")) == [
        ("replaced", None),
        ("bad_name", None),
        ("bad_name", None),
        ("failed", None),
        ("failed", None),
        ("written", 9007199254740993),
        ("failed", None),
        ("written", 1),
    ]
    assert read_folder_files(f"{lake.root}/{RAW}") == {
        "api/moves/a.json": b'{"id": 9007199254740993,"x": 1.50}',
        "api/moves/_b.json": b'{"id": 1}',
    }
    assert collect_ordered(result.unreadable_pages) == [(3, "types")]


def test_resumed_harvest_fetches_only_missing_urls(spark, lake):
    urls = [f"u{n}" for n in range(12)]
    pages_df = index(spark, ("Odd Name", [(url, url) for url in urls]))
    service = make_recorded_service(spark, *((url, 200, '{"id": 1}') for url in urls))
    requested_batches = []

    def fail_on_second_call(urls_df):
        requested_batches.append({url for url, in collect_ordered(urls_df)})
        if len(requested_batches) == 2:
            raise ConnectionError
        return service(urls_df)

    with pytest.raises(ConnectionError):
        harvest.harvest_rest_entities(
            lake, pages_df, fail_on_second_call, urls_per_commit=4
        )
    result = harvest.harvest_rest_entities(
        lake, pages_df, fail_on_second_call, resume=True
    )
    table_names = harvest.load_into_bronze(lake, result)
    assert (
        len(requested_batches[0]) == 4
        and requested_batches[2] == set(urls) - requested_batches[0]
    )

    outage_result = harvest.harvest_rest_entities(
        lake, pages_df, make_recorded_service(spark)
    )
    assert harvest.load_into_bronze(lake, outage_result) == {}
    assert spark.table(table_names["Odd Name"]).count() == len(urls)


def test_http_service_retries_transient_failures_and_follows_pagination(
    spark, tmp_path
):
    body_by_url = {
        "p1": '{"next": "p2", "results": []}',
        "p2": '{"next": "p1", "results": [1]}',
        "other": "{}",
    }
    attempted_urls = set()

    def flaky_get(url):
        if url not in attempted_urls:
            attempted_urls.add(url)
            return 503, None
        return (200, body_by_url[url]) if url in body_by_url else (404, None)

    service = rest.http_service(tasks=2, first_pause=0, get=flaky_get)
    urls = enumerate([*body_by_url, "missing"])
    start_urls_df = table(
        spark, [(i, "c", url) for i, url in urls], schemas.INDEX_START_SCHEMA
    )
    pages_df = index_walk.crawl_index(start_urls_df, service, Stage(tmp_path / "pages"))
    assert collect_unordered(
        index_walk.explode_index_entries(pages_df).drop(
            "collection_name", "name", "url"
        )
    ) == Counter(
        [
            (0, 1, "p1", "followed", 0),
            (0, 2, "p2", "loop", 1),
            (1, 1, "p2", "followed", 1),
            (1, 2, "p1", "loop", 0),
            (2, 1, "other", "failed", 0),
            (3, 1, "missing", "failed", 0),
        ]
    )


def test_http_get_rejects_file_urls():
    assert rest.http_get(f"file://{__file__}") == (400, None)


def test_writes_latest_valid_version_of_each_entity(spark, tmp_path):
    versions = [
        ("a.json", harvest_no, None, text)
        for harvest_no, text in enumerate(['{"old": 1}', "{}", '{"cut'])
    ]
    for collection, table_name in COLLECTION_TABLES.items():
        files_df = table(
            spark,
            versions if collection == "moves" else [],
            schemas.HARVESTED_FILE_SCHEMA,
        )
        files_df.write.parquet(f"{tmp_path}/{table_name}.parquet")
    assert collect_ordered(write_entity_documents(spark, str(tmp_path))) == [
        ("moves/a.json", 2, hashlib.sha256(b"{}").hexdigest())
    ]


def test_empty_index_fetches_nothing(spark, lake):
    result = harvest.harvest_rest_entities(
        lake, index(spark, ("moves", [])), make_recorded_service(spark)
    )
    assert result.entries.count() == result.files.count() == 0
