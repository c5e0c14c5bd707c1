"""Tests for text signals, the risk bound of the quality rules, and the additive classifier."""

import math

import numpy as np
import pytest

from paysieve.llm.additive_model import AdditiveModel, BoostingSettings
from paysieve.llm.quality_model import score_quality
from paysieve.llm.quality_rules import (
    RiskLimit,
    apply_quality_rules,
    binomial_upper_bound,
    calibrate_thresholds,
)
from paysieve.llm.signals import text_signals
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_text
from tests.support import assert_rows_equal, table

LABEL_SCHEMA = "doc_id long, quality int"


def test_counts_words_symbols_lines_and_repeats_per_document(spark):
    texts = [
        "a b c d e x a b c d e",
        "a b c d e",
        "z z z z z z",
        "é\u00a0😀 <#>\n \n \nhi\nhi\nhi\r\nhi",
        None,
    ]
    signals = text_signals(table(spark, enumerate(texts), DOCUMENT_SCHEMA).coalesce(1))
    assert_rows_equal(
        signals.select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        [
            (0, 11, 11, 0, 0, 10),
            (1, 5, 5, 0, 0, 0),
            (2, 6, 6, 0, 0, 6),
            (3, 6, 14, 3, 2, 0),
            (4, 0, 0, 0, 0, 0),
        ],
    )


@pytest.mark.parametrize(
    ("failures", "trials"), [(0, 59), (3, 100), (40, 41), (20, 900)]
)
def test_binomial_cdf_at_upper_bound_equals_significance_level(failures, trials):
    rate = binomial_upper_bound(failures, trials, 0.01)
    tail = sum(
        math.comb(trials, count) * rate**count * (1 - rate) ** (trials - count)
        for count in range(failures + 1)
    )
    assert tail == pytest.approx(0.01)
    assert (
        binomial_upper_bound(trials, trials, 0.01)
        == binomial_upper_bound(0, 0, 0.01)
        == 1
    )


def test_calibrated_thresholds_respect_risk_limit_in_every_stratum(spark):
    good_docs = spark.range(200 * 2000, numPartitions=4).selectExpr(
        "string(id % 200) AS stratum", "rand(1) AS signal"
    )
    # The signal is uniform, so the candidate thresholds reject 0.5%, 2%, 5.1% and 20% of the good documents.
    thresholds = calibrate_thresholds(
        good_docs, {"signal": [0.995, 0.98, 0.949, 0.8]}, RiskLimit(0.05, 0.95)
    ).toPandas()
    assert list(thresholds.rung) == [2] * 200 and (thresholds.risk_bound <= 0.05).all()


def test_quality_rules_are_calibrated_per_stratum(spark):
    doc_specs = (
        [("prose", "", 1)] * 900
        + [("prose", " " + "#" * 30, 0)] * 600
        + [("code", " " + "#" * 30, 1)] * 200
    )
    doc_specs += [(None, " " + "#" * 30, 0)] * 3
    docs = [
        (doc_id, generate_text(doc_id, 20) + suffix, lang)
        for doc_id, (lang, suffix, _) in enumerate(doc_specs)
    ]
    labels = table(
        spark,
        [(doc_id, quality) for doc_id, (*_, quality) in enumerate(doc_specs)],
        LABEL_SCHEMA,
    )
    verdicts = apply_quality_rules(
        table(spark, docs, f"{DOCUMENT_SCHEMA}, lang string"), labels
    ).toPandas()
    rejected = verdicts[~verdicts.kept & ~verdicts.base_failed]
    assert set(rejected.stratum) == {"prose"}
    assert (
        set(range(900, 1500)) <= set(rejected.doc_id)
        and len(rejected) < 600 + 0.05 * 900
    )


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(0).normal(size=(6000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)
    pairwise_model, main_effects_model = (
        AdditiveModel.fit(features[:4000], labels[:4000], BoostingSettings(pairs=n))
        for n in (1, 0)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        np.mean((pairwise_model.predict(features[4000:]) > 0.5) == labels[4000:]) > 0.95
    )
    assert (
        np.mean((main_effects_model.predict(features[4000:]) > 0.5) == labels[4000:])
        < 0.6
    )


def test_additive_model_fits_smooth_effect():
    rng = np.random.default_rng(1)
    features = np.c_[rng.uniform(-3, 3, 20_000), np.ones(20_000)]
    probabilities = 1 / (1 + np.exp(-2 * np.sin(features[:, 0])))
    model = AdditiveModel.fit(
        features, (rng.random(20_000) < probabilities).astype(int)
    )
    assert np.abs(model.predict(features) - probabilities).mean() < 0.03


def test_scores_default_to_one_half_without_labels(spark):
    docs = table(spark, [(1, "some text"), (2, None)], DOCUMENT_SCHEMA)
    assert_rows_equal(
        score_quality(docs, table(spark, [(1, None), (9, 1)], LABEL_SCHEMA)),
        [(1, 0.5), (2, 0.5)],
    )
