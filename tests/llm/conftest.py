"""Shared corpus and vocabulary fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpora import awkward_corpus, write_corpus
from vaxtally.llm import vocabulary
from vaxtally.llm.corpus import PIECE_MODEL, resolve_tokenizer_path


@pytest.fixture(scope="session")
def awkward_corpus_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("awkward_corpus"), awkward_corpus())


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(scope="module", params=["sample", "awkward_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def subwords() -> vocabulary.Vocabulary:
    return vocabulary.load(resolve_tokenizer_path(PIECE_MODEL))
