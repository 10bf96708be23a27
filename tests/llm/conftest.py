"""Shared corpus fixtures for the operator tests."""

import os

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, write_corpus
from tests.support import read_table


@pytest.fixture(scope="session")
def corpus_dir(samples, tmp_path_factory) -> str:
    """Write the sample documents and labels, adding edge cases and one very long text with null source and language."""
    sample_dir = str(samples / "sf0.01")
    edge_case_docs = [
        dict(doc_id=-i, text=text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 40_000)], 1)
    ]
    documents = read_table(sample_dir, "documents")
    labels = read_table(sample_dir, "labels")
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents + edge_case_docs, labels
    )


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list:
    return read_table(corpus_dir, "documents")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
