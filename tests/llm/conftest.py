"""Fixtures for the corpus operators."""

import pytest

from tests.llm.support import DOCUMENT_SCHEMA, make_edge_case_documents


@pytest.fixture
def corpus(frame):
    """Build a document DataFrame with zero-based IDs from texts or (text, source) pairs."""

    def build_corpus(texts):
        pairs = [text if isinstance(text, tuple) else (text, "site") for text in texts]
        return frame(
            DOCUMENT_SCHEMA, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
        )

    return build_corpus


@pytest.fixture
def odd_corpus(frame):
    return frame(DOCUMENT_SCHEMA, make_edge_case_documents())
