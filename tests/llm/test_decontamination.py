"""Tests for detecting synthetic benchmark questions, verbatim or with substituted parameters."""

import re

import pytest
from pyspark.sql.functions import col, count_if, xxhash64

from paysieve.llm import decontamination
from paysieve.llm.decontamination import MatchSettings, find_leaks
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_text
from tests.support import assert_rows_equal, get_physical_plan, table

QUESTION_TEMPLATE = "{0} walks {1} {2} to the market and then {3} walks {4} {2} more, so how far does she walk in {5} days?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ann", 3, "miles", "Ann", 3, 5)
SHORT_QUESTION = "which river runs under both bridges"
NUMERIC_TEXT = " ".join(map(str, range(20)))
BENCHMARK = [
    (7, ORIGINAL_QUESTION),
    (9, ORIGINAL_QUESTION),
    (8, SHORT_QUESTION),
    (10, "yes or no"),
    (11, NUMERIC_TEXT),
    (12, None),
]


@pytest.mark.parametrize(
    "settings",
    [
        MatchSettings(),
        MatchSettings(max_broadcast_bytes=0),
        MatchSettings(max_broadcast_bytes=0, filter_cells=1, rows_per_salt=1),
    ],
    ids=["broadcast", "filtered", "salted"],
)
def test_detects_only_copies_and_consistent_substitutions(spark, settings):
    passages = {
        1: ORIGINAL_QUESTION,
        2: ORIGINAL_QUESTION.upper().replace(" ", " \n"),
        3: QUESTION_TEMPLATE.format("Béa", "1,200.5", "km", "Béa", "1,200.5", 9),
        4: " ".join(ORIGINAL_QUESTION.split()[4:18]),
        5: SHORT_QUESTION.title(),
        6: QUESTION_TEMPLATE.format("Bob", 4, "km", "Eve", 4, 9),
        7: QUESTION_TEMPLATE.format("Bob", 4, "km", "Bob", 6, 9),
        8: " ".join(ORIGINAL_QUESTION.split()[:12]),
        9: "yes or no " + " ".join(map(str, range(50, 90))),
    }
    docs = table(
        spark,
        [
            (doc_id, f"{generate_text(doc_id, 9)} {text} {generate_text(-doc_id, 9)}")
            for doc_id, text in passages.items()
        ],
        DOCUMENT_SCHEMA,
    )
    benchmark = table(spark, BENCHMARK, "item_id long, text string")
    leaks = find_leaks(docs, benchmark, settings)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(leaks)
    )
    assert_rows_equal(
        leaks.select("doc_id", "item_id", "matched_tokens", "changed_slots"),
        [(1, 7, 23, 0), (2, 7, 23, 0), (3, 7, 23, 7), (4, 7, 14, 0), (5, 8, 6, 0)],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    windows = spark.range(200_000).withColumn("key", xxhash64("id"))
    candidates = decontamination._apply_bloom_filter(
        windows, windows.where("id < 5000").select("key"), cells=1000
    )
    true_positives, false_positives = candidates.agg(
        count_if(col("id") < 5000), count_if(col("id") >= 5000)
    ).first()
    assert true_positives == 5000 and false_positives < 0.015 * 195_000
    assert "BroadcastHashJoin" in get_physical_plan(candidates)
