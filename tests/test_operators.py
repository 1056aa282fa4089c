"""Test the distributed operators against brute-force results on skewed, multi-partition input."""

import json
import random
import re
from collections import Counter, defaultdict
from datetime import timedelta
from functools import wraps
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import functions as F

from tests.builders import (
    timestamp_at,
    collect_unordered,
    by_key,
    make_stack_frame,
    collect_ordered,
    make_staged_report,
    make_staged_df,
    table,
)
from tracelake.cli import get_builtin_queries
from tracelake.operators import graphs, json_trees, ordering, timelines
from tracelake.operators.profiling import field_completeness
from tracelake.operators.similarity import find_similar_sets
from tracelake.reports import clients, errors, stacks
from tracelake.session import clone_session


@pytest.fixture(scope="module")
def spark(spark):
    return clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def events(draw):
    """Return ``(key, value, id)`` rows with many tied values and a hot key on half the rows."""
    keys = ["hot"] * 4 + ["a", "b", "é", None]
    return [
        (draw.choice(keys), draw.choice([5, draw.randint(-99, 99)]), n)
        for n in range(600)
    ]


EVENT_SCHEMA = "key string, value long, id long"


def test_global_row_number_is_ordered_across_partitions(spark, events):
    numbered_df = ordering.with_global_row_number(
        table(spark, events, EVENT_SCHEMA), [F.desc("value"), "id"], "no"
    )
    sorted_events = sorted(events, key=lambda event: (-event[1], event[2]))
    assert by_key(numbered_df.select("no", "id")) == {
        n: e[2] for n, e in enumerate(sorted_events, start=1)
    }
    assert (
        max(collect_unordered(numbered_df.select(F.spark_partition_id())).values())
        < len(events) / 4
    )


def test_pairs_consecutive_rows_within_each_key(spark, events):
    pairs_df = ordering.pair_consecutive_rows(
        table(spark, events, EVENT_SCHEMA), "key", ["value", "id"]
    )
    sorted_events = sorted(events, key=lambda event: (str(event[0]), *event[1:]))
    expected = {a[2]: b[2] for a, b in pairwise(sorted_events) if a[0] == b[0]}
    assert (
        by_key(pairs_df.select("earlier.id", F.col("later.id").alias("next")))
        == expected
    )


def test_percentiles_are_exact(spark, events):
    events += [("single", 3, -1), ("single", None, -2)]
    quantiles = {"min": 0.0, "median": 0.5, "p99": 0.99, "max": 1.0}
    result_df = ordering.exact_percentiles(
        table(spark, events, EVENT_SCHEMA), "key", "value", "id", quantiles
    )
    assert by_key(result_df) == {
        key: pytest.approx(
            tuple(
                np.quantile(
                    [v for k, v, _ in events if k == key and v is not None],
                    list(quantiles.values()),
                )
            )
        )
        for key in {event[0] for event in events}
    }


@pytest.fixture
def times(draw) -> dict:
    boundary_times = [timestamp_at(seconds=60 * n) for n in range(3)]
    random_times = [
        timestamp_at(seconds=draw.randrange(0, 9000, 5), microseconds=n % 2)
        for n in range(300)
    ]
    return {
        "edge": boundary_times,
        "storm": [timestamp_at()] * 50 + random_times,
        "calm": random_times,
    }


def make_timeline_df(spark, times):
    return table(
        spark,
        [(k, t) for k, ts in times.items() for t in ts],
        "key string, at timestamp",
    )


def test_peak_rates_match_brute_force_window_counts(spark, times):
    period, expected = timedelta(seconds=60), {}
    for key, timestamps in times.items():
        counts = {
            t: sum(t - period < other <= t for other in timestamps)
            for t in sorted(timestamps)
        }
        expected[key] = (
            len(timestamps),
            max(counts.values()),
            max(counts, key=counts.get),
        )
    assert (
        by_key(
            timelines.compute_peak_rates(
                make_timeline_df(spark, times), "key", "at", period
            )
        )
        == expected
    )


def test_bursts_match_sequential_sessionization(spark, times):
    gap, expected = timedelta(seconds=60), []
    for key, timestamps in times.items():
        bursts = []
        for timestamp in sorted(timestamps):
            if not bursts or timestamp - bursts[-1][-1] > gap:
                bursts.append([])
            bursts[-1].append(timestamp)
        expected += [(key, burst[0], burst[-1], len(burst)) for burst in bursts]
    spans_df = timelines.build_event_spans(
        make_timeline_df(spark, times), "key", "at", gap
    )
    assert collect_unordered(timelines.merge_spans(spans_df, "key", gap)) == Counter(
        expected
    )


def test_connected_components_on_chain_star_and_random_edges(spark, draw):
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(150)]
    edges += [("hub", f"spoke{n}") for n in range(200)] + [("alone", "alone")]
    edges += [(str(draw.randrange(200)), str(draw.randrange(200))) for _ in range(90)]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for left, right in edges:
        expected |= dict.fromkeys(
            expected[left] | expected[right], expected[left] | expected[right]
        )

    members = defaultdict(set)
    components_df = graphs.connected_components(
        table(spark, edges, "left string, right string"), 40
    )
    for node, component in by_key(components_df).items():
        members[component].add(node)
    assert set(map(frozenset, members.values())) == set(expected.values())


def power_iteration(nodes, weights: dict, damping: float) -> dict:
    transitions = np.array(
        [[weights.get((a, b), 0) for b in nodes] for a in nodes], dtype=float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(500):
        scores = (1 - damping) / len(nodes) + damping * scores @ transitions
    return dict(zip(nodes, scores))


def test_page_rank_matches_power_iteration(spark, draw):
    nodes = [str(n) for n in range(30)]
    pairs = [(draw.choice(nodes[:20]), draw.choice(nodes[:25])) for _ in range(70)]
    weights = {pair: draw.randint(1, 9) for pair in pairs}
    rows = [(*edge, weight) for edge, weight in weights.items()] + [
        (None, n, 1) for n in nodes
    ]
    edges_df = table(spark, rows, "source string, target string, weight long")
    scores = by_key(graphs.page_rank(edges_df))
    assert scores == pytest.approx(power_iteration(nodes, weights, 0.85), rel=1e-10)


def test_page_rank_never_broadcasts_scores_or_edges(spark, monkeypatch, capsys):
    def explain_and_store(df):
        df.collect()
        df.explain()
        return original_store(df)

    original_store = graphs.store
    monkeypatch.setattr(graphs, "store", explain_and_store)
    rows = [("a", "b", 1), ("b", "a", 3)]
    scores_df = graphs.page_rank(
        table(spark, rows, "source string, target string, weight long")
    )
    assert by_key(scores_df) == pytest.approx({"a": 0.5, "b": 0.5})
    assert "Broadcast" not in capsys.readouterr().out


def test_method_rank_directs_edges_from_caller_to_callee(spark):
    call_stacks = {1: "abab", 2: "ccad", 3: "e", 4: "", 5: "ad"}
    rows = [
        make_staged_report(n, stack=[make_stack_frame(name) for name in methods])
        for n, methods in call_stacks.items()
    ]
    rows += [rows[0], make_staged_report(6, stack=[None, make_stack_frame("a")])]
    calls = Counter(
        (f"Shop::{b}", f"Shop::{a}")
        for methods in call_stacks.values()
        for a, b in pairwise(methods)
    )
    calls["Shop::a", "::"] = 1
    expected = power_iteration(
        ["::", *(f"Shop::{name}" for name in "abcde")], calls, 0.85
    )
    assert by_key(stacks.method_rank(make_staged_df(spark, rows))) == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1])
def test_similar_sets_match_brute_force_jaccard(spark, draw, monkeypatch, threshold):
    monkeypatch.setattr("tracelake.operators.similarity._SETS_PER_TILE", 4)
    sets = {n: {0, *draw.sample(range(1, 12), draw.randint(0, 10))} for n in range(60)}
    sets |= {
        60: set(range(100, 110)),
        61: set(range(100, 107)),
        62: set(range(100, 110)),
    }
    members_df = table(
        spark, [(n, i) for n in sets for i in sets[n]] * 2, "set_id int, item int"
    )
    pairs = (
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
    )
    assert collect_unordered(find_similar_sets(members_df, threshold)) == Counter(
        p for p in pairs if p[2] >= threshold
    )


def test_schema_discovery_widens_numbers_and_falls_back_to_string_on_conflict(spark):
    # The last three documents are synthetic invalid inputs.
    documents = [
        '{"n": 1, "w": 1.0, "big": 100000000000000000000}',
        '{"e": [], "q": {"k": {"x": 1}}, "z": null}',
        '{"n": 2e0, "q": [], "N": true, "l": [[{"a": null}], null], "o": {}}',
        '{"l": [[{"a": 1}]]}',
        '[{"no": 1}]',
        '{"no": NaN}',
        '{"no": 1} x',
    ]
    schema_df = json_trees.discover_schema(
        table(spark, [(d,) for d in documents], "content string")
    )
    assert by_key(schema_df) == {
        "n": "double",
        "w": "double",
        "big": "bigint",
        "e": "array",
        "e[]": "string",
        "q": "string",
        "z": "string",
        "N": "boolean",
        "l": "array",
        "l[]": "array",
        "l[][]": "struct",
        "l[][].a": "bigint",
        "o": "struct",
    }


def test_profile_lists_all_types_for_each_field(spark):
    # Synthetic documents with a duplicate key, an unpaired surrogate and JSON-like strings.
    files = {
        "b": r'{"k": {"gone": 1}, "k": [1.0, -2, null], "x\ud83d": "{\"a\": 1}", "\u00e9": "true"}',
        "a": ' {"k": [{"n": 1e400}, 7, 8]}\n',
        "deep": '{"d":' * 1100 + "[false]" + "}" * 1100,
        "bad": '{"no": 1',
    }
    profile_df = json_trees.profile_fields(
        table(spark, files.items(), "path string, content string")
    )
    assert collect_unordered(profile_df) == Counter(
        [
            ("k", "array", 2, 2, "a"),
            ("k[]", "double", 1, 1, "b"),
            ("k[]", "bigint", 3, 2, "a"),
            ("k[]", "null", 1, 1, "b"),
            ("k[]", "struct", 1, 1, "a"),
            ("k[].n", "double", 1, 1, "a"),
            ("x?", "string", 1, 1, "b"),
            ("é", "string", 1, 1, "b"),
            *((".".join("d" * n), "struct", 1, 1, "deep") for n in range(1, 1100)),
            (".".join("d" * 1100), "array", 1, 1, "deep"),
            (".".join("d" * 1100) + "[]", "boolean", 1, 1, "deep"),
        ]
    )


def test_profile_does_not_materialize_or_shuffle_values_of_small_documents(spark):
    content = json.dumps(
        {f"k{n}": {"list": [{"text": "[[[[[[[", "n": n}]} for n in range(20)}
    )
    files_df = table(
        spark, [(str(n), content) for n in range(30)], "path string, content string"
    )
    profile_df = json_trees.profile_fields(files_df)
    assert spark.read.parquet(*profile_df.inputFiles()).count() == 30
    plan = spark.sql("EXPLAIN SELECT * FROM {found}", found=profile_df).first().plan
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+", "", plan)
    )
    assert shuffle_keys == ["field_path, value_type", "path"]
    assert collect_unordered(profile_df.drop("field_path", "value_type")) == {
        (30, 30, "0"): 100
    }


def test_profile_counts_each_file_path_once_across_small_large_and_deep_documents(
    spark,
):
    # Synthetic edge cases: null and duplicate paths, and keys that look like nested field paths.
    files = [
        ("twice", '{"a.b": 1, "a": {"b": 9007199254740993}, "l[]": "x", "": [[], {}]}'),
        ("twice", json.dumps({"a": {"b": 2}, "l": ['": 1'] * 5000})),
        ("twice", '{"a" : {"b": 3}, "d": [[[[[[null]]]]]]}'),
        (None, '{"a": {"b": 4}, "d": [[[[[]]]]]}'),
        (None, '{"a": {}, "only": ""}'),
        ("null", None),
        ("empty", ""),
        ("no keys", "{}"),
    ]
    profile_df = json_trees.profile_fields(
        table(spark, files, "path string, content string")
    )
    assert collect_unordered(profile_df) == Counter(
        [
            ("a", "struct", 5, 2, "twice"),
            ("a.b", "bigint", 5, 2, "twice"),
            ("l", "array", 1, 1, "twice"),
            ("l[]", "string", 5001, 1, "twice"),
            ("", "array", 1, 1, "twice"),
            ("[]", "array", 1, 1, "twice"),
            ("[]", "struct", 1, 1, "twice"),
            ("only", "string", 1, 1, None),
            *(("d" + "[]" * n, "array", 2, 2, "twice") for n in range(5)),
            ("d" + "[]" * 5, "array", 1, 1, "twice"),
            ("d" + "[]" * 6, "null", 1, 1, "twice"),
        ]
    )
    assert (
        json_trees.profile_fields(
            table(spark, [], "path string, content string")
        ).count()
        == 0
    )


def test_arrow_udf_emits_one_deep_document_per_batch(spark, monkeypatch):
    def spy_arrow_udf(func, return_type):
        @wraps(func)
        def wrapper(texts):
            result = func(texts)
            return (
                record_batch_size(result)
                if isinstance(result, pa.Array)
                else map(record_batch_size, result)
            )

        return original_arrow_udf(wrapper, return_type)

    def record_batch_size(batch):
        batch_sizes.add([len(batch)])
        return batch

    original_arrow_udf = F.arrow_udf
    batch_sizes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    monkeypatch.setattr(F, "arrow_udf", spy_arrow_udf)
    # Synthetic documents nested too deeply for Spark's parsers, all processed in a single task.
    documents = [
        (f'{{"k{n}":' + "[" * 1100 + "true" + "]" * 1100 + "}",) for n in range(3)
    ]
    single_partition_spark = clone_session(spark, {"spark.sql.shuffle.partitions": "1"})
    values_df = json_trees.flatten_json_values(
        table(single_partition_spark, documents, "content string")
    )
    leaves_df = values_df.filter("kind = 'boolean'").select(
        json_trees.field_path(F.col("steps")), "count"
    )
    assert by_key(leaves_df) == {f"k{n}" + "[]" * 1100: 1 for n in range(3)}
    assert set(batch_sizes.value) == {1}


def test_typical_documents_do_not_use_arrow_udf(spark, data_dir, monkeypatch):
    monkeypatch.delattr(F, "arrow_udf")
    for name in ("root_causes", "discover_schema", "entity_changes"):
        assert get_builtin_queries()[name](spark, data_dir).count() > 0


def test_root_causes_traverses_inner_errors_to_any_depth(spark):
    # Synthetic error chains, including a truncated one and one too deep for standard JSON parsers.
    root_error = json.dumps(
        {"ClassName": "Root", "Message": 'é\n"', "InnerError": '{"ClassName": "No"}'}
    )
    deep_chain = '{"InnerError":' * 30_000 + root_error + "}" * 30_000
    inner_errors = [None, "plain text", root_error[:-1], "{}", root_error, deep_chain]
    rows = [
        make_staged_report(n, Error={"ClassName": "Outer", "InnerError": t})
        for n, t in enumerate(inner_errors)
    ]
    result_df = errors.root_causes(
        make_staged_df(spark, [*rows, rows[4], make_staged_report(9, Error=None)])
    )
    assert by_key(result_df.drop("outer_class")) == {
        0: (0, "Outer", None),
        1: (0, "Outer", None),
        2: (0, "Outer", None),
        3: (1, None, None),
        4: (1, "Root", 'é\n"'),
        5: (30_001, "Root", 'é\n"'),
    }


def test_empty_input_returns_zero_totals(spark):
    empty_df = make_staged_df(spark, [])
    assert collect_ordered(field_completeness(empty_df, ["MachineName"])) == [
        ("MachineName", 0, 0, 0, 0)
    ]
    assert collect_ordered(clients.geo_rollup(empty_df)) == [
        (0, None, None, None, 0, 0)
    ]
