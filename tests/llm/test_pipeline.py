"""Per-stage and end-to-end tests for the pipeline from raw documents to batches."""

from functools import partial

import corpus_pipeline
from paysieve.sources.tables import read_table
from paysieve.workspace import run_concurrently, stored
from tests.llm.corpora import LEAKED_TEXT, generate_text, write_corpus


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    original = generate_text(1, 200)
    passage = generate_text(2, 60)
    texts = [
        original,
        "1 2 3",
        f"{original} more",
        f"{passage}\n{generate_text(3, 90)}",
        None,
        f"{generate_text(4, 90)}:{passage}",
    ]
    data_dir = write_corpus(
        tmp_path, list(enumerate([*texts, f"{generate_text(5, 90)} {LEAKED_TEXT}"]))
    )
    docs, stage_outputs = read_table(spark, data_dir, "documents"), []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_dtypes
        stage_outputs.append(dict(docs.select("doc_id", "text").collect()))
    assert [sorted(output) for output in stage_outputs] == [
        [0, 2, 3, 5, 6],
        [0, 3, 5, 6],
        [0, 3, 5, 6],
        [0, 3, 5],
    ]
    assert stage_outputs[-1] == {
        0: original,
        3: texts[3],
        5: f"{generate_text(4, 90)}:",
    }
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    } == {0, 3, 5}


def test_pipeline_handles_edge_case_and_empty_corpora(spark, odd_corpus, empty_corpus):
    runs = [
        partial(corpus_pipeline.run, spark, data_dir)
        for data_dir in (odd_corpus, empty_corpus)
    ]
    edge_case_result, empty_result = run_concurrently(spark, runs)
    packed_ids = {row.doc_id for row in edge_case_result.collect()}
    assert packed_ids and packed_ids.isdisjoint({1, 2, 3, 4, 2**62})
    assert empty_result.isEmpty() and empty_result.dtypes == edge_case_result.dtypes
