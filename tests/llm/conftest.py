from __future__ import annotations

import pytest

# Columns that a table may bring along and that have names the operators use themselves.
CLASHING = ["size", "_id", "_s", "component", "copies", "count", "row", "node"]


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""

    def build(rows: list[tuple]):
        full = [(*row, "en", "web")[:4] if len(row) < 4 else row for row in rows]
        df = spark.createDataFrame(full, "doc_id long, text string, lang string, source string")
        return df.selectExpr("*", *[f"'x' AS {name}" for name in CLASHING])

    return build
