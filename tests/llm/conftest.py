"""Small document tables with the odd rows that every corpus operator must take."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from llm_rows import DOCUMENT, ODD_TEXTS


@pytest.fixture
def docs(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, source) rows."""

    def build(rows):
        full = [(r[0], r[1], None, r[2] if len(r) > 2 else "site", None) for r in rows]
        return spark.createDataFrame(full, DOCUMENT)

    return build


@pytest.fixture
def odd_docs(docs):
    """Null, empty, very long and repeated texts, null sources, and a row that repeats."""
    rows = [(i, t, None if i % 3 == 0 else "site") for i, t in enumerate(ODD_TEXTS)]
    return docs(rows + [rows[-1]])
