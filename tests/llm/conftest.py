"""Frames for the text operators: odd rows and columns that clash with theirs."""

from __future__ import annotations

import pytest

SENTENCE = "the quick brown fox jumps over the lazy dog near a quiet river bank at dawn"


@pytest.fixture
def odd_docs(spark):
    """Made-up documents: nulls, repeats, very long and very short texts."""
    long_text = " ".join(f"word{i % 997}x{i}" for i in range(30_000))
    rows = [
        (1, SENTENCE), (2, SENTENCE), (3, None), (4, ""), (5, " \n\t "), (6, "one"), (7, long_text),
        (8, f"before {SENTENCE.upper()} after"), (8, "twice the same id"), (None, "no id"), (9, "É ß 日本 😀  a   b\n \n c "),
    ]
    return spark.createDataFrame(
        [(i, t, "en", 7, "x", 0) for i, t in rows],
        "doc_id long, text string, lang string, digest int, words string, n_chars long",
    )


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.limit(0)
