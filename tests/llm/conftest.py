"""Helpers for the corpus operators' tests: documents built from plain tuples."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    def build(rows):
        """Documents from (doc_id, text[, lang]) tuples."""
        full = [(i, t, *(rest or ["en"]), "made up", None if t is None else len(t)) for i, t, *rest in rows]
        return spark.createDataFrame(full, DOCUMENT)

    return build
