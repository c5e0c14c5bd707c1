"""Tests for every corpus job on sample, edge-case and empty tables."""

import hashlib
import zlib
from functools import partial

import numpy as np
import pandas as pd
import pytest

from paysieve.llm import jobs, jobs_sql
from paysieve.workspace import run_concurrently
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_DOCUMENTS
from tests.support import connect_duckdb

PER_ROW_JOBS = (
    jobs.near_duplicates,
    jobs.url_verdicts,
    jobs.language_model_scores,
    jobs.repeated_spans,
    jobs.quality_verdicts,
    jobs.quality_scores,
    jobs.languages,
    jobs.benchmark_leaks,
    jobs.licences,
)
JOBS = (*PER_ROW_JOBS, jobs.length_bucketed_batches)


def run_all_jobs(spark, data_dir: str) -> dict:
    results = run_concurrently(
        spark,
        [partial(lambda job: job(spark, data_dir).toArrow(), job) for job in JOBS],
    )
    return dict(zip(JOBS, results))


@pytest.fixture(scope="module")
def sample(spark, sample_tables):
    return {
        job: result.to_pandas()
        for job, result in run_all_jobs(spark, sample_tables).items()
    }


@pytest.fixture(scope="module")
def odd(spark, odd_corpus):
    return run_all_jobs(spark, odd_corpus)


@pytest.fixture(scope="module")
def documents(sample_tables):
    labels = pd.read_parquet(f"{sample_tables}/labels.parquet")
    return pd.read_parquet(f"{sample_tables}/documents.parquet").merge(labels, "left")


def span_digests(rows: list[tuple]) -> list[tuple]:
    return [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force.remove_repeated_spans(
            rows
        )
    ]


@pytest.mark.parametrize("job", PER_ROW_JOBS)
def test_returns_one_result_per_edge_case_row(odd, job):
    assert sorted(odd[job][0].to_pylist(), key=str) == sorted(
        (doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS), key=str
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (jobs.length_bucketed_batches, {"n_tokens": 0, "batch_id": None}),
        (jobs.language_model_scores, {"n_tokens": 1, "n_known": 1}),
        (jobs.quality_verdicts, {"n_words": 0, "base_failed": True, "kept": False}),
        (jobs.languages, {"lang_pred": "und", "score": 0.0, "rejected": True}),
        (jobs.benchmark_leaks, {"contaminated": False, "item_id": None}),
        (jobs.licences, {"has_license": False, "licenses": None}),
    ],
)
def test_null_and_empty_texts_return_documented_defaults(odd, job, expected):
    actual = [
        {name: row[name] for name in expected}
        for row in odd[job].to_pylist()
        if row["doc_id"] in (1, 2)
    ]
    assert actual == [expected] * 2


def test_edge_case_scores_are_in_range(odd):
    assert all(
        -np.inf < score <= 0
        for score in odd[jobs.language_model_scores]["score"].to_pylist()
    )
    for job in (jobs.quality_scores, jobs.languages):
        assert all(0 <= score <= 1 for score in odd[job]["score"].to_pylist())
    assert [
        row["doc_id"]
        for row in odd[jobs.benchmark_leaks].to_pylist()
        if row["contaminated"]
    ] == [2**62]


def test_empty_tables_return_empty_results_with_same_column_types(
    spark, empty_corpus, odd
):
    for job, result in run_all_jobs(spark, empty_corpus).items():
        assert (len(result), result.schema.types) == (0, odd[job].schema.types)


@pytest.mark.parametrize(
    ("job", "plainly"),
    [
        (jobs.repeated_spans, span_digests),
        (jobs.near_duplicates, brute_force.near_duplicates),
    ],
)
def test_exact_jobs_match_brute_force(sample, odd, documents, job, plainly):
    assert sorted(sample[job].itertuples(index=False)) == sorted(
        plainly(list(zip(documents.doc_id, documents.text)))
    )
    actual = [tuple(row.values()) for row in odd[job].to_pylist()]
    assert sorted(actual, key=str) == sorted(plainly(EDGE_CASE_DOCUMENTS), key=str)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.language_model_scores, jobs_sql.UNIGRAM_SCORES),
        (jobs.quality_verdicts, jobs_sql.TEXT_COUNTS),
        (jobs.url_verdicts, jobs_sql.MATCHING_URL_RULES),
    ],
    ids=["unigrams", "counts", "rules"],
)
def test_exact_columns_match_reference_sql(sample, sample_tables, documents, job, sql):
    connection = connect_duckdb(sample_tables)
    connection.register(
        "held_out",
        documents[[zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in documents.doc_id]],
    )
    expected = connection.sql(f"FROM ({sql}) ORDER BY 1").df()
    actual = sample[job][expected.columns].sort_values(
        expected.columns[0], ignore_index=True
    )
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-9)


def test_network_outperforms_unigram_baseline_on_held_out_texts(sample):
    held_out = sample[jobs.language_model_scores].query("held_out")
    assert (
        held_out.score.sum() - held_out.base_score.sum()
    ) / held_out.n_tokens.sum() > 0.1


def test_quality_rules_reject_most_low_quality_texts_with_few_false_rejections(
    sample, documents
):
    retention_rates = (
        sample[jobs.quality_verdicts]
        .merge(documents)
        .query("not base_failed")
        .groupby("quality")
        .kept.mean()
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.4


def test_quality_and_language_predictions_are_accurate_on_held_out_texts(
    sample, documents
):
    scored = (
        sample[jobs.quality_scores]
        .merge(documents)
        .query("held_out")
        .dropna(subset="quality")
    )
    identified = sample[jobs.languages].merge(documents).query("held_out")
    assert (scored.predicted == scored.quality).mean() > 0.97
    assert (identified.lang_pred == identified.lang).mean() > 0.98
    assert not identified[identified.quality == 1].rejected.any()


def test_contamination_and_licence_flags_match_substring_search(
    sample, sample_tables, documents
):
    items = [
        " ".join(text.split())
        for text in pd.read_parquet(f"{sample_tables}/benchmark.parquet").text
    ]
    leaks = sample[jobs.benchmark_leaks].merge(documents)
    licences = sample[jobs.licences].merge(documents)
    texts = [" ".join(text.split()) for text in leaks.text]
    assert list(leaks.contaminated) == [
        any(item in text for item in items) for text in texts
    ]
    assert list(licences.has_license) == list(
        licences.text.str.contains("icensed under|Released under|rights reserved")
    )


def test_blocks_hosts_with_blocked_words_when_no_rule_matches(sample):
    unmatched = sample[jobs.url_verdicts].query("rule.isna()")
    assert list(unmatched.verdict == "block") == list(
        unmatched.host.str.contains("casino|bets|pills|adult|spam|ads-")
    )
