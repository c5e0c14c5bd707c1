"""Tests for the Jaccard join and connected components against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, least, lit, spark_partition_id

from paysieve.llm import components, prefix_join
from paysieve.llm.components import connected_components
from paysieve.llm.near_duplicates import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from paysieve.workspace import session_setting, stored
from tests.llm import brute_force
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS, generate_text
from tests.support import assert_rows_equal, table


def generate_near_duplicates(num_docs: int) -> list[tuple[int, str]]:
    """Generate documents by randomly editing earlier ones, so similarities fall on both sides of any threshold."""
    rng = random.Random(7)
    texts = [generate_text(seed, 70).split() for seed in range(3)]
    while len(texts) < num_docs:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            start = rng.randrange(len(words))
            words[start : start + rng.randint(0, 2)] = rng.choices(
                ["p", "q"], k=rng.randint(0, 1)
            )
        texts.append(words)
    return list(zip(rng.sample(range(10 * num_docs), num_docs), map(" ".join, texts)))


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(),
        JoinSettings(block_bytes=5000, tile_bytes=4000),
        JoinSettings(2, 0.9, tile_bytes=9000),
    ],
    ids=["default", "many-tiles", "pairs-of-words"],
)
def test_groups_match_brute_force(spark, settings):
    rows = generate_near_duplicates(300)
    expected = brute_force.near_duplicates(rows, settings.width, settings.ratio)
    assert 10 < len({component for *_, component in expected}) < 200
    assert_rows_equal(
        near_duplicate_groups(table(spark, rows, DOCUMENT_SCHEMA), settings), expected
    )


@pytest.mark.parametrize(
    ("rows", "settings"),
    [
        (
            generate_near_duplicates(300),
            JoinSettings(block_bytes=5000, tile_bytes=4000),
        ),
        (EDGE_CASE_DOCUMENTS, JoinSettings()),
        ([], JoinSettings()),
    ],
    ids=["many-tiles", "odd", "empty"],
)
def test_jaccard_join_returns_each_pair_once_and_counts_matches_per_row(
    spark, rows, settings
):
    pairs, members = brute_force.jaccard_join(rows)
    assert bool(pairs) == bool(rows)
    joined = jaccard_join(table(spark, rows, DOCUMENT_SCHEMA), settings)
    assert_rows_equal(joined.pairs, pairs)
    assert_rows_equal(joined.members, members)


def test_deduplication_keeps_one_row_per_group_with_inclusive_threshold(spark):
    words = generate_text(1, 14).split()
    other_words = generate_text(2, 23).split()
    texts = [
        (5, words),
        (2, words[:12]),
        (2, words[:12]),
        (7, other_words),
        (8, other_words[:19]),
    ]
    texts += [(9, []), (10, []), (None, words)]
    rows = [(doc_id, " ".join(text), "extra") for doc_id, text in texts]
    assert_rows_equal(
        drop_near_duplicates(table(spark, rows, f"{DOCUMENT_SCHEMA}, key string")),
        rows[2:],
    )


def test_long_path_forms_single_component(spark):
    path = random.Random(1).sample(range(100), 40)
    edges = [*zip(path, path[1:]), (200, 201), (201, 200), (300, 300), (None, 5)]
    expected = [(node, min(path)) for node in path if node != min(path)] + [(201, 200)]
    assert_rows_equal(
        connected_components(table(spark, edges, "a long, b long")), expected
    )


@pytest.mark.parametrize(
    ("hub", "step"), [(-1, components._large_star), (30_000, components._small_star)]
)
def test_hub_node_does_not_cause_partition_skew(spark, hub, step):
    endpoints = col("id"), lit(hub)
    edges = spark.range(0, 30_000, 1, 6).select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("component")
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        updated_edges = step(
            edges, stored(components._aggregate_neighbours(edges), "centres")
        )
        partition_sizes = (
            updated_edges.select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
            .collect()
        )
    assert [size for _, size in partition_sizes] == [5000] * 6
    assert_rows_equal(
        connected_components(edges).groupBy("component").count(),
        [(min(hub, 0), 30_000)],
    )


def test_prefix_extends_only_over_low_cost_tokens():
    assert prefix_join.choose_matches(np.r_[[2.0] * 10, [1e6] * 40], prefix=10) == 1
    assert prefix_join.choose_matches(np.r_[[2.0] * 13, [1e6] * 37], prefix=10) == 4


def test_near_duplicate_group_needs_one_verification_per_member(monkeypatch):
    calls, original_overlap = [], prefix_join._overlap
    monkeypatch.setattr(
        prefix_join,
        "_overlap",
        lambda *pair: calls.append(1) or original_overlap(*pair),
    )
    token_sets = [
        prefix_join.TokenSet(label, 102, np.arange(100), 19, 3) for label in range(200)
    ]
    assert sorted(prefix_join.spanning_links(token_sets, Fraction(4, 5))) == [
        (label, 0) for label in range(1, 200)
    ]
    assert len(calls) == 199
