"""Test the physical plan properties that the jobs rely on to scale to large datasets."""

import pickle
import re
import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.builders import make_stack_frame, make_staged_report, make_staged_df
from tracelake import scratch
from tracelake.cli import get_builtin_queries
from tracelake.models import table_guess, unusual
from tracelake.operators import similarity
from tracelake.reports.clients import client_clusters
from tracelake.session import clone_session
from tracelake.sources.storage import Folder
from tracelake.sources.upserts import UpsertTable

SINGLE_PLAN_REPORTS = [
    "account_daily_trend",
    "account_error_spikes",
    "account_trend_lines",
    "all_accounts_summary",
    "all_accounts_table_counts",
    "application_frame_blame",
    "approx_distinct_ips",
    "approx_file_size_quantiles",
    "endpoint_errors",
    "error_groups",
    "extract_incident_fields",
    "field_completeness",
    "forwarded_client_ips",
    "geo_rollup",
    "hot_stack_frames",
    "ip_peak_rates",
    "ip_profiles",
    "machine_hotspots",
    "message_templates",
    "reconcile_raw_and_stage",
    "request_key_profile",
    "subnet_frequency",
    "unassigned_incidents",
    "zone_storage_stats",
]


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain_query(name: str) -> str:
        get_builtin_queries()[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize("name", SINGLE_PLAN_REPORTS)
def test_report_plan_has_no_python_udf_cross_join_or_single_partition(plan_of, name):
    assert not re.findall(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan_of(name)
    )


@pytest.mark.parametrize(
    "name, columns",
    [
        ("top_ips", "Request:struct<IpAddress:string>"),
        ("staged_row_count", "source_file:string"),
        ("approx_heavy_ips", "Request:struct<IpAddress:string>"),
        (
            "application_frame_blame",
            "report_id:bigint,Error:struct<ClassName:string,"
            "StackTrace:array<struct<FileName:string,MethodName:string>>>",
        ),
        (
            "hot_stack_frames",
            "report_id:bigint,Error:struct<StackTrace:array<"
            "struct<LineNumber:bigint,FileName:string,MethodName:string>>>",
        ),
    ],
)
def test_scan_prunes_unused_nested_fields(plan_of, name, columns):
    assert re.findall("ReadSchema: struct<(.*)>", plan_of(name)) == [columns]


def test_root_causes_reads_only_error_fields(plan_of, monkeypatch):
    def explain_and_store(df, **metrics):
        df.explain("formatted")
        return scratch.store_measured(df, **metrics)

    monkeypatch.setattr(
        "tracelake.operators.json_trees.store_measured", explain_and_store
    )
    assert re.findall("ReadSchema: struct<(.*)>", plan_of("root_causes"))[0] == (
        "report_id:bigint,Error:struct<Message:string,ClassName:string,InnerError:string>"
    )


def test_top_ips_per_account_uses_partial_window_group_limit(plan_of):
    assert "row_number(), 5, Partial" in plan_of("top_ips_per_account")


@pytest.fixture
def as_if_large(spark):
    return clone_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        },
    )


def test_large_client_cluster_triggers_skew_join(as_if_large, capsys):
    single_user_df = as_if_large.range(5000, numPartitions=8).selectExpr(
        "id AS report_id",
        "named_struct('IpAddress', string(id)) AS Request",
        "named_struct('Identifier', 'roamer') AS User",
    )
    clusters_df = client_clusters(single_user_df)
    assert {(row.cluster_id, row.cluster_ips) for row in clusters_df.collect()} == {
        ("0", 5000)
    }
    clusters_df.explain()
    assert "skew=true" in capsys.readouterr().out


def make_similar_reports(spark):
    """Build many reports that differ only in report ID and IP address."""
    template_df = make_staged_df(
        spark, [make_staged_report(0, table="t", stack=[make_stack_frame()])]
    )
    reports_df = template_df.withColumn(
        "report_id", F.explode(F.sequence(F.lit(1), F.lit(8000)))
    ).repartition(8)
    request_col = F.col("Request").withField(
        "IpAddress", F.col("report_id").cast("string")
    )
    return scratch.store(reports_df.withColumn("Request", request_col))


def equal_sets(spark):
    entries_df = spark.range(8000, numPartitions=8).selectExpr(
        "id AS set_id", "id div 8000 AS item", "1 AS size", "1 AS remaining"
    )
    return similarity._salted_prefix_join(entries_df, entries_df.filter("set_id = 0"))


def one_clue(spark):
    reports_df = make_similar_reports(spark)
    return table_guess.predict(reports_df, scratch.store(table_guess.train(reports_df)))


def one_habit(spark):
    return unusual.unusual_ip_scores(make_similar_reports(spark))


@pytest.mark.parametrize(
    "job, key",
    [
        (equal_sets, "item"),
        (one_clue, "clue"),
        (one_habit, "aspect"),
    ],
)
def test_hot_key_triggers_skew_join(as_if_large, capsys, monkeypatch, job, key):
    def collect_and_explain(df):
        df.collect()
        df.explain()
        return df

    monkeypatch.setattr(
        unusual, "store", lambda df: scratch.store(collect_and_explain(df))
    )
    collect_and_explain(job(as_if_large))
    assert f"(skew=true) [{key}" in capsys.readouterr().out


def test_key_prefix_filter_is_pushed_down(plan_of):
    assert "StringStartsWith(object_key,Raw/crashes/)" in plan_of(
        "reconcile_raw_and_stage"
    )


def test_upsert_table_is_filtered_by_key_before_shuffle(spark, tmp_path, capsys):
    table = UpsertTable(spark, tmp_path / "keyed", "id long", ["id"])
    for source in "ab":
        table.upsert(spark.range(9), source)
    table.read(matching=spark.range(5)).filter("id > 3").explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("row_number(), 1, Partial")[2]
    assert "LeftSemi" in pre_shuffle_plan
    assert "GreaterThan(id,3)" in pre_shuffle_plan


def test_json_is_not_reparsed_for_each_selected_field(plan_of):
    # Every file is parsed once. The other calls are conditional: a check and a reparse for a file
    # with parse errors, two more checks for a non-object, and one parse for a fractional map value.
    assert plan_of("extract_incident_fields").count("from_json(") == 6


def test_tasks_run_without_library_installed_on_executors(tmp_path):
    (tmp_path / "a").write_text("found")
    pickled_task = cloudpickle.dumps(lambda: Folder(tmp_path).read("a"))
    script = "import pickle, sys; pickle.dump(pickle.load(sys.stdin.buffer)(), sys.stdout.buffer)"
    output = subprocess.check_output(
        [sys.executable, "-I", "-c", script], input=pickled_task
    )
    assert pickle.loads(output) == b"found"


class FakeClusterSession:
    """Fake SparkSession and SparkContext with a cluster master."""

    def __init__(self, conf):
        checkpoint_dirs = [None]
        self.conf = conf
        self.sparkContext = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )


def test_cluster_scratch_uses_configured_checkpoint_dir_without_local_fallback():
    session = FakeClusterSession({"spark.checkpoint.dir": "s3a://shared/scratch"})
    assert scratch.new_scratch_folder(session, "table").startswith(
        "s3a://shared/scratch/table-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_root(FakeClusterSession({}))
