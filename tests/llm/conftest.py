"""Shared fixtures for the corpus operator tests."""

import os

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    return corpus.write_edge_case_tables(tmp_path_factory.mktemp("corpus"))


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward_corpus, sample_dir):
    """Return a data directory for checking a report against a brute-force implementation."""
    return awkward_corpus if request.param == "awkward" else sample_dir(0.001)


@pytest.fixture
def texts(folder):
    """Return the document texts in the data directory, keyed by ``doc_id``."""
    return dict(corpus.read_table_rows(folder, "documents", "doc_id", "text"))


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "TOKENIZER_DIR does not name the vocabulary files"
    )


@pytest.fixture
def documents(spark):
    """Provide a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda *texts: spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)
