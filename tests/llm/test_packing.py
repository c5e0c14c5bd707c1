"""Tests for bucket boundaries against exhaustive search, and round-trip tests for batch packing."""

import os
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paysieve.llm.packing import (
    PackingSettings,
    fill_batches,
    optimal_boundaries,
    pack_documents,
    plan_batches,
)
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_text
from tests.support import table

PAD_TOKEN_ID = 50_256


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 50), min_size=1, max_size=8),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimise_padding(histogram, buckets):
    def padded_size(boundaries) -> int:
        return sum(
            count * min(b for b in boundaries if b >= length)
            for length, count in histogram.items()
        )

    candidates = [
        (*subset, max(histogram))
        for size in range(buckets)
        for subset in combinations(histogram, size)
    ]
    actual = optimal_boundaries(histogram, buckets)
    assert len(actual) <= buckets and padded_size(actual) == min(
        map(padded_size, candidates)
    )


def test_batches_contain_every_token_once_within_token_budget(spark):
    rows = [
        (doc_id, generate_text(doc_id, doc_id * 3) + " it's  é😀\n\n 12<|endoftext|>")
        for doc_id in range(40)
    ]
    docs = table(spark, rows, DOCUMENT_SCHEMA)
    packing_settings = PackingSettings(max_length=64, buckets=4, token_budget=200)
    plan = pack_documents(docs, packing_settings)
    batches = {
        batch.batch_id: batch.token_ids
        for batch in fill_batches(docs, plan, PAD_TOKEN_ID, packing_settings).collect()
    }
    restored = {doc_id: [] for doc_id, _ in rows}
    for sequence in sorted(plan.collect()):
        ids = batches[sequence.batch_id][sequence.slot]
        assert len(ids) == sequence.padded_length and set(ids[sequence.n_tokens :]) <= {
            PAD_TOKEN_ID
        }
        restored[sequence.doc_id] += ids[: sequence.n_tokens]
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    assert restored == {doc_id: tokenizer.encode(text).ids for doc_id, text in rows}
    assert sorted(batches) == list(range(len(batches)))
    assert all(len(ids) * len(ids[0]) <= 200 for ids in batches.values())


def test_skewed_lengths_produce_full_batches_regardless_of_partitioning(spark):
    lengths = table(
        spark,
        [(doc_id, 10 if doc_id % 50 else 30) for doc_id in range(1001)],
        "doc_id long, n_tokens long",
    )
    packing_settings = PackingSettings(max_length=30, buckets=2, token_budget=100)
    plan = plan_batches(lengths, packing_settings)
    assert sorted(plan.collect()) == sorted(
        plan_batches(lengths.repartition(3), packing_settings).collect()
    )
    assert (
        plan.toPandas().groupby(["padded_length", "batch_id"]).size().tolist()
        == [10] * 98 + [3] * 7
    )


def test_rejects_token_budget_below_max_length():
    with pytest.raises(ValueError, match="token_budget"):
        PackingSettings(max_length=100, token_budget=99)
