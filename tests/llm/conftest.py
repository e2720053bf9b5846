"""Shared helpers of the corpus tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) or full rows."""
    def build(rows):
        full = [(*r, "en", "web", len(r[1] or "")) if len(r) == 2 else r for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)
    return build
