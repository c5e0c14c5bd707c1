"""Fixtures that provide input directories for the corpus jobs."""

import pytest

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd"), EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"), [])
