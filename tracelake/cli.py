"""Command-line interface. Run ``python -m tracelake --help`` for usage."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tracelake import schemas
from tracelake.plans.account_report import AccountReport
from tracelake.plans.entities import key_fill, load_entity_folder
from tracelake.plans.ingest import MODES, LoadSettings, run_load
from tracelake.plans.landing import (
    CRASH_FOLDER,
    compact_raw_files,
    land_raw_files,
    resolve_raw_folder,
)
from tracelake.plans.merges import IpSummary
from tracelake.plans.refine import raw_to_gold
from tracelake.plans.sync import sync_bronze
from tracelake.queries import (
    accounts,
    clients,
    entities,
    errors,
    files,
    loads,
    sketches,
    tables,
)
from tracelake.reports.loads import zone_storage_stats
from tracelake.session import build_session
from tracelake.sources.bronze import SCHEMA_MODES, table_load_history
from tracelake.sources.csv_files import export_csv_report
from tracelake.sources.documents import profile_json_folder
from tracelake.sources.files import Inventoried, list_folder
from tracelake.sources.lake import BRONZE, Lake
from tracelake.sources.rest import http_service
from tracelake.streaming.files import ingest_files
from tracelake.streaming.job import StreamJob

CommandResults = dict[str, DataFrame]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and print the first rows of each result DataFrame."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tracelake").setLevel(logging.INFO)
    spark = spark or build_session(options.master, dict(options.conf))
    if options.export_inventory and options.export:
        options.export = Inventoried(options.export, options.export_inventory)
    for title, df in options.run(spark, options).items():
        if options.csv:
            df = export_csv_report(df, f"{options.csv}/{title}", options.single_file)
        print(title)
        df.show(options.rows, truncate=80)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of :mod:`tracelake.queries`, keyed by name."""
    return {
        name: function
        for module in (
            loads,
            files,
            tables,
            entities,
            accounts,
            clients,
            errors,
            sketches,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load(spark: SparkSession, options: argparse.Namespace) -> CommandResults:
    overrides = {
        f.name: getattr(options, f.name, None) for f in dataclasses.fields(LoadSettings)
    }
    settings = LoadSettings(
        **{name: value for name, value in overrides.items() if value is not None}
    )
    if options.wide:
        settings = dataclasses.replace(settings, attribute=None)
    return {options.mode: run_load(_lake(spark, options), options.mode, settings)}


def _land(spark: SparkSession, options: argparse.Namespace) -> CommandResults:
    return {
        "manifest": land_raw_files(
            _lake(spark, options), options.export, options.raw_folder
        )
    }


def _compact(spark: SparkSession, options: argparse.Namespace) -> CommandResults:
    return {
        "packed": compact_raw_files(_lake(spark, options), options.export).drop(
            "content"
        )
    }


def _refine(spark: SparkSession, options: argparse.Namespace) -> CommandResults:
    lake = _lake(spark, options)
    gold_df = raw_to_gold(lake, options.export, options.raw_folder, options.landed_only)
    return {"daily_errors": gold_df}


def _merge(spark: SparkSession, options: argparse.Namespace) -> CommandResults:
    merge_result_df = IpSummary(_lake(spark, options)).merge_export(
        options.export, options.export_id
    )
    return {"ip_summary": merge_result_df.orderBy("IpCount", ascending=False)}


def _watch(spark: SparkSession, options: argparse.Namespace) -> CommandResults:
    lake = _lake(spark, options)
    job = StreamJob(spark, lake.zone(BRONZE), options.every)
    ingested = ingest_files(
        job, resolve_raw_folder(lake, options.raw_folder, options.landed_only)
    )
    job.wait()
    return {"quarantine": ingested.quarantine.read()}


def _storage(spark: SparkSession, options: argparse.Namespace) -> CommandResults:
    listing_df = list_folder(spark, options.lake).withColumnRenamed(
        "path", "object_key"
    )
    return {"storage": zone_storage_stats(listing_df).orderBy("zone", "folder")}


def _harvest(spark: SparkSession, options: argparse.Namespace) -> CommandResults:
    lake = _lake(spark, options)
    service = http_service(options.tasks)
    start_url_rows = [
        (position, *name_and_url)
        for position, name_and_url in enumerate(options.collections)
    ]
    start_urls_df = spark.createDataFrame(start_url_rows, schemas.INDEX_START_SCHEMA)
    collections = list(dict(options.collections))
    sync_result = sync_bronze(
        lake, collections, start_urls_df, service, service, options.resume
    )
    return {
        "actions": sync_result.actions.groupBy(
            "collection_name", "index_complete", "action"
        ).count(),
        "outcomes": sync_result.harvest.entries.groupBy(
            "collection_name", "outcome"
        ).count(),
        "broken_walks": sync_result.broken_walks,
    }


def _entities(spark: SparkSession, options: argparse.Namespace) -> CommandResults:
    lake = _lake(spark, options)
    table_name = load_entity_folder(
        lake, options.export, options.table, options.schema_mode
    )
    return {
        "keys": key_fill(spark.table(table_name)),
        "quarantine": spark.table(f"{table_name}_quarantine"),
    }


def _profile(spark: SparkSession, options: argparse.Namespace) -> CommandResults:
    profile_df = profile_json_folder(spark, options.export)
    return {"fields": profile_df.orderBy("field_path", "value_type")}


def _history(spark: SparkSession, options: argparse.Namespace) -> CommandResults:
    table_name = _lake(spark, options).table_name(BRONZE, options.table)
    return {"history": table_load_history(spark, table_name).orderBy("version")}


def _account(spark: SparkSession, options: argparse.Namespace) -> CommandResults:
    report = AccountReport(spark, options.export, options.account)
    return {
        "totals": report.counters(),
        "date_range": report.date_range(),
        "days": report.newest_first(),
        "tables": report.table_counts(),
        "statistics": report.statistics(),
        "trend": report.trend(),
        "rejected": report.rejected(),
    }


def _query(spark: SparkSession, options: argparse.Namespace) -> CommandResults:
    return {options.name: get_builtin_queries()[options.name](spark, options.data_dir)}


def _lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    lake = Lake(spark, options.lake, options.lake_name)
    lake.attach()
    return lake


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    common_parser.add_argument(
        "--conf", type=_pair, action="append", default=[], metavar="KEY=VALUE"
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to show"
    )
    common_parser.add_argument(
        "--csv", metavar="FOLDER", help="also save each result below this folder"
    )
    common_parser.add_argument(
        "--parts",
        dest="single_file",
        action="store_false",
        help="leave a large CSV in parts",
    )
    common_parser.add_argument(
        "--export-inventory",
        metavar="TABLE",
        help="the input folder's files, to save listing them",
    )
    common_parser.set_defaults(export=None)

    lake_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    lake_parser.add_argument("lake", help="the lake's root folder or URI")
    lake_parser.add_argument(
        "--lake-name", default="lake", help="the prefix of its databases"
    )
    lake_parser.add_argument(
        "--raw-folder", default=CRASH_FOLDER, help="the reports' raw folder"
    )
    lake_parser.add_argument(
        "--landed-only",
        action="store_true",
        help="find raw files by the landings' manifests",
    )

    parser = argparse.ArgumentParser(prog="tracelake")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, argparse.Namespace], CommandResults],
        summary: str,
        parent: argparse.ArgumentParser = lake_parser,
        choices: dict[str, str] | None = None,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[parent],
            help=summary,
            description=summary,
            epilog="\n".join(
                f"{key:28}{text}" for key, text in (choices or {}).items()
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        return subparser

    load_parser = add_command(
        "load", _load, "load crash reports and report on them", choices=MODES
    )
    load_parser.add_argument("mode", choices=MODES)
    load_parser.add_argument(
        "--export", help="a folder to copy into the raw zone first"
    )
    load_parser.add_argument(
        "--inventory", help="a table of the lake's objects, to save listing them"
    )
    load_parser.add_argument("--attribute", help="the dotted path to keep")
    load_parser.add_argument("--alias", help="the name of its column")
    load_parser.add_argument(
        "--wide", action="store_true", help="keep whole reports instead"
    )
    load_parser.add_argument(
        "--infer-schema", action="store_true", help="also keep every field found"
    )
    load_parser.add_argument("--sql", help="the report's statement")
    load_parser.add_argument(
        "--position", type=int, help="load from this file of the listing on"
    )
    load_parser.add_argument(
        "--file-limit", type=int, help="try the load on this many files"
    )
    for int_option in (
        "chunk-size",
        "chunks-per-commit",
        "table-batches",
        "table-files",
    ):
        load_parser.add_argument(f"--{int_option}", type=int, metavar="N")
    for str_option in (
        "stage-folder",
        "stage-format",
        "stage-compression",
        "table",
        "results-folder",
    ):
        load_parser.add_argument(f"--{str_option}", metavar="NAME")

    add_command("land", _land, "copy an export into the raw zone").add_argument(
        "export"
    )
    add_command("compact", _compact, "pack an export into a bronze table").add_argument(
        "export"
    )
    add_command("refine", _refine, "rebuild bronze, silver and gold").add_argument(
        "--export"
    )
    merge_parser = add_command(
        "merge", _merge, "add an export's new files to the stored IP summary"
    )
    merge_parser.add_argument("export")
    merge_parser.add_argument(
        "--export-id", help="what the export is known by, if not its location"
    )
    add_command("storage", _storage, "count files and bytes per zone")
    add_command("history", _history, "list the writes to a bronze table").add_argument(
        "table"
    )
    add_command("watch", _watch, "add new raw files to a bronze table").add_argument(
        "--every", metavar="INTERVAL", help='keep watching, as in "1 minute"'
    )

    harvest_parser = add_command(
        "harvest", _harvest, "bring bronze tables up to date with a REST service"
    )
    harvest_parser.add_argument(
        "collections", type=_pair, nargs="+", metavar="NAME=INDEX_URL"
    )
    harvest_parser.add_argument(
        "--resume", action="store_true", help="fetch only what is still missing"
    )
    harvest_parser.add_argument(
        "--tasks", type=int, default=4, help="how many tasks fetch at once"
    )

    entities_parser = add_command(
        "entities", _entities, "load a folder of entities into a bronze table"
    )
    entities_parser.add_argument("export", metavar="folder")
    entities_parser.add_argument("table")
    entities_parser.add_argument(
        "--schema-mode", choices=SCHEMA_MODES, default="replace"
    )

    profile_parser = add_command(
        "profile", _profile, "show the fields of a folder of JSON files", common_parser
    )
    profile_parser.add_argument("export", metavar="folder")

    account_parser = add_command(
        "account", _account, "report one account's errors from a folder", common_parser
    )
    account_parser.add_argument("export")
    account_parser.add_argument(
        "account", nargs="?", help="omit it for the reports without an account"
    )

    query_descriptions = {
        name: inspect.getdoc(query) for name, query in get_builtin_queries().items()
    }
    query_parser = add_command(
        "query",
        _query,
        "run a ready-made query on a data folder",
        common_parser,
        query_descriptions,
    )
    query_parser.add_argument("name", choices=query_descriptions, metavar="name")
    query_parser.add_argument("data_dir")
    return parser
