from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Build a documents table from texts, numbered from 0."""

    def build(texts, **columns):
        rows = [(i, t, *(c[i] for c in columns.values())) for i, t in enumerate(texts)]
        extra = "".join(f", {name} string" for name in columns)
        return spark.createDataFrame(rows, f"doc_id long, text string{extra}")

    return build
