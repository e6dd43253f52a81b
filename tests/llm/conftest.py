"""Helpers for small tables that a test builds itself. All their texts are made up for the tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """A table of documents from texts, or from (id, text) pairs."""

    def make(texts, lang="en"):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t in pairs], DOCUMENTS)

    return make
