"""Rows that every operator must survive, and the folder of public tokenizers."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls in every column, no text, one very long text, repeated rows, and
    columns named like those that operators use inside."""
    rows = [(1, "the quick brown fox jumps over the lazy dog " * 12, "en", "a", 1),
            (2, None, "en", None, None), (3, "", None, "a", 0), (4, " \t\n \n", "en", "a", 5),
            (None, "a text without an id", "en", "a", 20), (None, None, None, None, None),
            (5, "wort und satz über öl " * 40_000, "de", "a", 880_000),
            (6, "x" * 300_000, "en", "a", 300_000), (7, "same text twice", "en", "a", 15),
            (7, "same text twice", "en", "a", 15), (8, "  …!?", "en", "a", 5)]
    clashing = ("keep", "lines", "document", "counts", "bits", "component", "label", "words", "toxic")
    frame = spark.createDataFrame(rows, SCHEMA)
    return frame.selectExpr("*", *[f"'{name}' AS {name}" for name in clashing])


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
