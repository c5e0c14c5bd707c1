"""Tests for suffix arrays against naive sorting, and repeated-span removal against brute force."""

import os
import random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from paysieve.llm.census import DocumentBlocks
from paysieve.llm.repeats import RepeatSettings, find_repeats, remove_repeats
from paysieve.llm.suffix_array import permuted_lcp, suffix_array
from paysieve.workspace import get_shuffle_partition_count
from tests.llm import brute_force
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_text
from tests.support import assert_rows_equal, table

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab", b"aab" * 5]), max_size=80
).map(b"".join)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.binary(max_size=60) | REPETITIVE_BYTES)
@example(generate_text(1, 300, "ab").encode() * 3)
def test_suffix_array_and_lcp_match_naive_sort(text):
    order = sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = {
        b: len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *order], order)
    }
    data = np.frombuffer(text, np.uint8)
    assert suffix_array(data).tolist() == order
    assert permuted_lcp(data, suffix_array(data)).tolist() == [
        expected_lcp[start] for start in range(len(text))
    ]


@pytest.mark.parametrize(
    "sizes",
    [
        RepeatSettings(),
        RepeatSettings(
            block_bytes=2000, shard_bytes=500, common_anchor=3, very_common_anchor=20
        ),
        RepeatSettings(width=9, common_anchor=1, very_common_anchor=1),
    ],
    ids=["default", "all-routes", "single-windows"],
)
def test_repeated_spans_match_brute_force(spark, sizes):
    rng = random.Random(3)
    fragments = [
        generate_text(seed, rng.randint(2, 30), "abé") for seed in range(40)
    ] + ["z" * 3000, "ha " * 40]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=4)))
        for doc_id in rng.sample(range(-50, 500), 120)
    ]
    rows += [(1000 + i, fragments[0] * 3) for i in range(60)]
    actual = find_repeats(table(spark, rows, DOCUMENT_SCHEMA), sizes).collect()
    assert sorted(actual) == sorted(
        brute_force.remove_repeated_spans(rows, sizes.width)
    )


def test_repeat_requires_fifty_byte_match_in_single_earlier_document(spark):
    text = generate_text(1, 40)
    rows = [
        (1, text[:30]),
        (2, text[30:80]),
        (3, text[:60]),
        (4, f"<{text[30:79]}>"),
        (5, f"<{text[30:80]}>"),
    ]
    spans = {
        row.doc_id: row.spans
        for row in find_repeats(table(spark, rows, DOCUMENT_SCHEMA)).collect()
    }
    assert spans == {1: [], 2: [], 3: [], 4: [], 5: [(0, 51)]}


def test_remove_repeats_preserves_columns_and_utf8_boundaries(spark):
    shared = generate_text(1, 20)
    rows = [
        (1, f"{shared}é", 0, "a"),
        (2, f"new {shared}è!", 0, "b"),
        (3, f" {shared}", 0, "c"),
        (4, None, None, None),
    ]
    deduplicated = remove_repeats(
        table(spark, rows, f"{DOCUMENT_SCHEMA}, n_chars long, spans string")
    )
    assert_rows_equal(deduplicated, [rows[0], (2, "new !", 5, "b"), rows[3]])


def test_frequent_passage_emits_at_most_one_row_per_task_and_block(spark, monkeypatch):
    rows = [(doc_id, f"{doc_id} {generate_text(1, 200)}") for doc_id in range(100)]
    calls = []
    original_beside = DocumentBlocks.beside

    def spy_beside(blocks, other, *args):
        calls.append((blocks.count, other))
        return original_beside(blocks, other, *args)

    monkeypatch.setattr(DocumentBlocks, "beside", spy_beside)
    actual = find_repeats(
        table(spark, rows, DOCUMENT_SCHEMA), RepeatSettings(common_anchor=10)
    ).collect()
    block_count, matches = calls[-1]
    assert sorted(actual) == sorted(brute_force.remove_repeated_spans(rows, 50))
    assert matches.count() <= block_count * get_shuffle_partition_count(spark)
