"""Per-stage and end-to-end tests for the corpus pipeline."""

import pickle
import subprocess
import sys
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle

import corpus_pipeline
from tests.llm.corpus import (
    SCHEMA,
    make_document,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    create_docs_df,
)
from tests.support.compare import collect_records
from tidebook.llm.language import RankTable
from tidebook.llm.repeats import cut_fragments

PASSAGE = generate_text("passage", 60)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    clean_rows = [
        make_document(n, generate_text(n, 200), source=f"source {n % 3}")
        for n in range(30)
    ]
    dirty_rows = [
        make_document(40, "12345 !!! 678"),
        make_document(41, clean_rows[1]["text"]),
        make_document(42, replace_random_words(clean_rows[2]["text"], 0, 2)),
        make_document(43, f"{generate_text(43, 90)} <{PASSAGE}>", source="source 1"),
        make_document(44, f"[{PASSAGE}] {generate_text(44, 90)}", source="source 1"),
    ]
    docs = create_docs_df(
        spark, [*clean_rows, *dirty_rows, *make_edge_case_documents()], clashing=True
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    stage_inputs = []

    def capture_input(stage):
        def wrapper(session, input_df, sf_dir):
            assert input_df.columns == docs.columns
            stage_inputs.append(collect_records(input_df))
            return stage(session, input_df, sf_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    chunks = collect_records(corpus_pipeline.run(spark, str(tmp_path)))

    raw, filtered, deduplicated, stripped, mixed = (
        Counter(r["doc_id"] for r in rows) for rows in stage_inputs
    )
    assert set(raw - filtered) == {40, 1002, 1003, 1004}
    assert filtered - deduplicated == Counter([41, 42, 1008, 1009, 2**63 - 1])
    assert stripped == deduplicated
    changed_texts = {
        row["doc_id"]: row["text"]
        for row in stage_inputs[3]
        if row not in stage_inputs[2]
    }
    assert (
        changed_texts.keys() == {44, 1006}
        and changed_texts[44] == f"[] {generate_text(44, 90)}"
    )
    assert mixed[0] == mixed[44] == 3 and mixed[1005] == 1
    assert Counter(chunk["doc_id"] for chunk in chunks if chunk["piece"] == 0) == mixed


def test_empty_input_returns_no_chunks(spark, tmp_path):
    pq.write_table(pa.Table.from_pylist([], SCHEMA), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_executor_code_unpickles_without_package_installed():
    payload = cloudpickle.dumps(
        [cut_fragments, RankTable({"aa": ["a"]})], pickle.HIGHEST_PROTOCOL
    )
    script = "import pickle, sys; sys.modules['tidebook'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=payload, check=True)
