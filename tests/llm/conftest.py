"""Rows that every text operator must take: nulls, blanks, repeats, long texts, clashing names."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, key string, removed int, found int"


@pytest.fixture()
def documents(spark):
    """A function from ``(doc_id, text[, source])`` rows to a documents table with extra columns."""
    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", len(r[1] or ""), "k", 1, 2) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return make


ODD = [(None, "lost its id"), (1, None), (2, ""), (3, " \n\t "), (4, "same again"), (4, "same again"), (5, "word " * 60_000, None)]
