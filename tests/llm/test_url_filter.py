"""Tests for URL rules, word segmentation against exhaustive search, and naive Bayes against its formula."""

import math
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm.jobs import URL_RULES
from paysieve.llm.url_filter import (
    Rule,
    apply_rules,
    classify_urls,
    naive_bayes,
    segment,
    split_urls,
)
from tests.support import assert_rows_equal, table


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.ORG/en/12?x=/y#z",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, None),
        ("x://com/de/a://b", "com", "/de/a://b", "com/de/", "block"),
        ("http://É.com:80/DE/\n", "É.com:80", "/DE/\n", None, None),
        ("example.org/es/", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages = table(
        spark,
        [(page_id, url) for page_id, (url, *_) in enumerate(cases)],
        "page_id long, url string",
    )
    assert_rows_equal(
        apply_rules(split_urls(pages), URL_RULES),
        [(page_id, *case[1:]) for page_id, case in enumerate(cases)],
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.text("ab", min_size=1, max_size=8),
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.integers(1, 50)),
)
def test_segmentation_maximises_likelihood(name, counts):
    def likelihood(words: list[str]) -> float:
        return math.prod(counts.get(word, 10.0 ** -len(word)) / 1000 for word in words)

    splits = [
        offsets
        for size in range(len(name))
        for offsets in combinations(range(1, len(name)), size)
    ]
    max_likelihood = max(
        likelihood(
            [name[start:end] for start, end in pairwise([0, *offsets, len(name)])]
        )
        for offsets in splits
    )
    words = segment(name, counts, 1000)
    assert "".join(words) == name and likelihood(words) == pytest.approx(
        max_likelihood, rel=1e-9, abs=0
    )


def test_naive_bayes_matches_hand_computed_posterior(spark):
    rows = [(["a", "a", "b"], True), (["b"], False), (["c"], False)]
    examples = table(spark, rows, "tokens array<string>, blocked boolean")
    scored = naive_bayes(
        examples,
        table(
            spark,
            [(1, ["a", "a", "c", "new"]), (2, [])],
            "id int, tokens array<string>",
        ),
    )
    blocked = 2 / 5 * (3 / 6) ** 2 * (1 / 6)
    allowed = 3 / 5 * (1 / 5) ** 2 * (2 / 5)
    assert_rows_equal(
        scored.drop("tokens"), [(1, blocked / (blocked + allowed)), (2, 0.4)]
    )


def test_segments_and_classifies_hosts_using_page_vocabulary(spark):
    hosts = {
        "bestcasinobonus": "block",
        "gardenroads": "allow",
        "bestgardennews": "allow",
    }
    html = "<p class='gardenro'>Best garden roads, bonus news</p>"
    rows = [
        (page_id, f"https://{host}.test/a", html)
        for page_id, host in enumerate([*hosts] * 10)
    ]
    verdicts = classify_urls(
        table(spark, rows, "page_id long, url string, html string"), []
    )
    expected = zip(
        ["best casino bonus test", "garden roads test", "best garden news test"],
        hosts.values(),
    )
    assert_rows_equal(verdicts.select("host_words", "verdict").distinct(), expected)


def test_decodes_and_segments_paths_to_classify_unseen_compounds(spark):
    training_urls = [
        "http://a.bad/freebonus/1",
        "http://a.bad/winnow",
        "http://a.good/gardennews",
        "http://a.good/cafétips",
    ]
    cases = {
        "http://a.new/7/BonusNow": ("bonus now", "block"),
        "http://a.new/caf%C3%A9news": ("café news", "allow"),
        "http://a.new/100%/tips": ("tips", "allow"),
    }
    html = "free bonus win now garden news café tips"
    rows = [
        (page_id, url, html) for page_id, url in enumerate([*training_urls * 9, *cases])
    ]
    pages = table(spark, rows, "page_id long, url string, html string")
    verdicts = classify_urls(
        pages, [Rule("block", "bad", "/"), Rule("allow", "good", "/")]
    )
    assert_rows_equal(
        verdicts.where("rule IS NULL").select("path_words", "verdict"), cases.values()
    )
