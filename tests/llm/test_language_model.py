"""Tests for the language model: finite-difference gradient check, normalisation and held-out likelihood."""

from dataclasses import replace

import numpy as np
import pytest

from paysieve.llm.language_model import LanguageModel, ModelSettings
from paysieve.llm.log_bilinear import LogBilinear
from tests.llm.corpora import DOCUMENT_SCHEMA
from tests.support import assert_rows_equal, table

RNG = np.random.default_rng(0)
INITIAL_MODEL = LogBilinear.initial(
    RNG.dirichlet(np.ones(6)), context=2, dimensions=3, seed=0
)
RANDOM_MODEL = replace(
    INITIAL_MODEL, parameters=RNG.normal(0, 0.5, len(INITIAL_MODEL.parameters))
)
CONTEXTS = RNG.integers(0, 6, (2, 9))
TARGETS = RNG.integers(0, 6, 9)
NOISE = np.array([0, 0, 3, 5])
SENTENCES = [
    "the cat was running",
    "the dog was jumping",
    "a bird sang loudly",
    "a fish swam quietly",
]


@pytest.fixture(scope="module")
def model(spark):
    docs = table(spark, enumerate(SENTENCES * 500), DOCUMENT_SCHEMA).coalesce(2)
    return LanguageModel.learn(
        docs, ModelSettings(word_classes=4, ending_classes=3, batch_size=32, merges=2)
    )


def test_gradient_matches_finite_differences_of_nce_loss():
    def nce_loss(parameters: np.ndarray) -> float:
        inputs, positions, outputs, biases = replace(
            RANDOM_MODEL, parameters=parameters
        ).parts()
        predicted = sum(
            inputs[context] @ position for context, position in zip(CONTEXTS, positions)
        )
        log_odds = predicted @ outputs.T + biases - np.log(len(NOISE))
        return np.mean(
            np.logaddexp(0, -log_odds[range(9), TARGETS])
            + np.logaddexp(0, log_odds[:, NOISE]).sum(axis=1)
        )

    steps = 1e-6 * np.eye(len(RANDOM_MODEL.parameters))
    expected = [
        (
            nce_loss(RANDOM_MODEL.parameters + step)
            - nce_loss(RANDOM_MODEL.parameters - step)
        )
        / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(
        RANDOM_MODEL.gradient(CONTEXTS, TARGETS, NOISE), expected, atol=1e-6
    )


def test_symbol_probabilities_sum_to_one():
    total = sum(
        np.exp(RANDOM_MODEL.log_probabilities(CONTEXTS, np.full(9, symbol)))
        for symbol in range(6)
    )
    np.testing.assert_allclose(total, 1)


def test_priors_match_smoothed_class_frequencies(model):
    vocabulary = model.vocabulary.toArrow()
    class_counts = np.bincount(
        model.classes.of(vocabulary["token"].combine_chunks()),
        vocabulary["count"].to_numpy() + 1,
    )
    class_counts[model.classes.other] += 1
    np.testing.assert_allclose(model.network.prior, class_counts / class_counts.sum())


def test_word_order_affects_network_score_but_not_unigram_score(spark, model):
    docs = table(
        spark,
        enumerate(
            ["The cat was jumping", "jumping was cat the", "the cat was singing"]
        ),
        DOCUMENT_SCHEMA,
    )
    fluent, scrambled, out_of_vocab = scores = sorted(model.score(docs).collect())
    assert fluent.base_score == pytest.approx(scrambled.base_score)
    assert fluent.score > fluent.base_score + 1 > scrambled.score + 2
    assert (out_of_vocab.n_tokens, out_of_vocab.n_known) == (5, 4)
    assert_rows_equal(model.score(docs, common_words=2), scores)
