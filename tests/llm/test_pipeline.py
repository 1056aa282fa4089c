"""Tests for the corpus pipeline. The toxic text here is synthetic test data."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import make_documents_df, generate_text, with_conflicting_columns
from tracelake.llm.steps import materialize_step


def collect_stage_outputs(spark, docs, data_dir) -> dict[str, list]:
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns[:5] == list(corpus_pipeline.DOCUMENT_COLUMN_TYPES)
        docs = materialize_step(stage(spark, with_conflicting_columns(docs), data_dir))
        assert name == "tokenize" or len(docs.columns) == 5
        outputs[name] = docs.collect()
    return outputs


def test_each_stage_outputs_expected_documents(spark, data_dir):
    shared_lines = "\n".join(generate_text(seed, 8) for seed in range(3))
    texts = {
        1: f"{shared_lines}\n{generate_text(3, 50)}",
        2: f"{generate_text(4, 50)}\n{shared_lines}",
        3: shared_lines,
        4: "you stupid worthless idiot",
        5: generate_text(5, 20_000),
        6: generate_text(5, 20_000) + " and one more",
        7: None,
        8: "",
    }
    rows = [*texts.items(), (1, texts[1]), (None, "no id")]
    outputs = collect_stage_outputs(spark, make_documents_df(spark, rows), data_dir)
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }
    assert id_counts["toxicity"] == Counter([1, 1, 2, 3, 5, 6, 7, 8, None])
    assert id_counts["line_dedup"] == Counter([1, 2, 5, 6, 7, 8])
    assert (2, generate_text(4, 50), None, None, len(generate_text(4, 50))) in outputs[
        "line_dedup"
    ]
    assert id_counts["near_duplicates"] == Counter([1, 2, 5, 7, 8])
    assert set(id_counts["mix_sources"].values()) == {1, 2}
    assert id_counts["tokenize"] == id_counts["mix_sources"]
    assert all(
        (row.n_tokens == 0) == (row.doc_id in (7, 8)) for row in outputs["tokenize"]
    )


def test_all_stages_handle_empty_input(spark, data_dir):
    assert not any(
        collect_stage_outputs(spark, make_documents_df(spark, []), data_dir).values()
    )


def test_run_tokenizes_resampled_documents(spark, data_root):
    tokens_df = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    assert set(Counter(row.doc_id for row in tokens_df.collect()).values()) == {1, 2}
