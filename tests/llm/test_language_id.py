"""Tests for compression-based language identification on synthetic languages."""

import random

import pytest

from paysieve.llm.language_id import (
    LanguageDictionaries,
    identify_languages,
    filter_identified,
)
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_text
from tests.support import assert_rows_equal, table

VOCABULARIES = {
    "first": generate_text(1, 200),
    "second": generate_text(2, 200),
    "greek": generate_text(3, 200, "αβγδε"),
}


def generate_language_text(language: str, seed: int, num_words: int = 40) -> str:
    return " ".join(
        random.Random(seed).choices(VOCABULARIES[language].split(), k=num_words)
    )


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (seed, generate_language_text(language, seed), language)
        for language in VOCABULARIES
        for seed in range(30)
    ]
    return LanguageDictionaries.learn(
        table(spark, [*rows, (1, "123", "digits")], f"{DOCUMENT_SCHEMA}, lang string")
    )


def test_identifies_language_from_full_text_ignoring_case_and_punctuation(
    spark, dictionaries
):
    texts = [
        generate_language_text("greek", 50).upper(),
        generate_language_text("first", 50, 3).replace(" ", "!!, "),
        f"{generate_language_text('first', 51, 2000)} {generate_language_text('second', 52, 6000)}",
    ]
    predictions = identify_languages(
        table(spark, enumerate(texts), DOCUMENT_SCHEMA), dictionaries
    )
    assert set(dictionaries.contents) == set(VOCABULARIES)
    assert_rows_equal(
        predictions.where("NOT rejected").select("doc_id", "lang_pred"),
        [(0, "greek"), (1, "first"), (2, "second")],
    )


def test_rejects_unknown_and_evenly_mixed_languages(spark, dictionaries):
    mixed_text = f"{generate_language_text('first', 1, 3000)} {generate_language_text('second', 2, 3000)}"
    rows = [
        (1, generate_text(9, 300, "стуфх"), 0.1),
        (2, mixed_text, 0.2),
        (3, "42", None),
        (4, generate_language_text("first", 60), None),
    ]
    assert_rows_equal(
        filter_identified(
            table(spark, rows, f"{DOCUMENT_SCHEMA}, score double"), dictionaries
        ),
        rows[3:],
    )
